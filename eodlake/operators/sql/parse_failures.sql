-- Reference result of parse_failures, appended to common.sql.
SELECT 'Prev Close' AS column_name, count(*) FILTER (WHERE (raw_prev_close IS NOT NULL AND regexp_replace(raw_prev_close, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_prev_close IS NOT NULL AND regexp_replace(raw_prev_close, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_prev_close), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_prev_close) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Open' AS column_name, count(*) FILTER (WHERE (raw_open IS NOT NULL AND regexp_replace(raw_open, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_open IS NOT NULL AND regexp_replace(raw_open, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_open), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_open) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'High' AS column_name, count(*) FILTER (WHERE (raw_high IS NOT NULL AND regexp_replace(raw_high, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_high IS NOT NULL AND regexp_replace(raw_high, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_high), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_high) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Low' AS column_name, count(*) FILTER (WHERE (raw_low IS NOT NULL AND regexp_replace(raw_low, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_low IS NOT NULL AND regexp_replace(raw_low, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_low), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_low) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Last' AS column_name, count(*) FILTER (WHERE (raw_last IS NOT NULL AND regexp_replace(raw_last, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_last IS NOT NULL AND regexp_replace(raw_last, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_last), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_last) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Close' AS column_name, count(*) FILTER (WHERE (raw_close IS NOT NULL AND regexp_replace(raw_close, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_close IS NOT NULL AND regexp_replace(raw_close, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_close), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_close) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'VWAP' AS column_name, count(*) FILTER (WHERE (raw_vwap IS NOT NULL AND regexp_replace(raw_vwap, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_vwap IS NOT NULL AND regexp_replace(raw_vwap, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_vwap), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_vwap) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Volume' AS column_name, count(*) FILTER (WHERE (raw_volume IS NOT NULL AND regexp_replace(raw_volume, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_volume IS NOT NULL AND regexp_replace(raw_volume, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_volume), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_volume) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Turnover' AS column_name, count(*) FILTER (WHERE (raw_turnover IS NOT NULL AND regexp_replace(raw_turnover, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_turnover IS NOT NULL AND regexp_replace(raw_turnover, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_turnover), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_turnover) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Trades' AS column_name, count(*) FILTER (WHERE (raw_trades IS NOT NULL AND regexp_replace(raw_trades, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_trades IS NOT NULL AND regexp_replace(raw_trades, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_trades), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_trades) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT 'Deliverable Volume' AS column_name, count(*) FILTER (WHERE (raw_deliverable_volume IS NOT NULL AND regexp_replace(raw_deliverable_volume, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_deliverable_volume IS NOT NULL AND regexp_replace(raw_deliverable_volume, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_deliverable_volume), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_deliverable_volume) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
UNION ALL SELECT '%Deliverble' AS column_name, count(*) FILTER (WHERE (raw_pct_deliverble IS NOT NULL AND regexp_replace(raw_pct_deliverble, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '')) AS present_values, count(*) FILTER (WHERE (raw_pct_deliverble IS NOT NULL AND regexp_replace(raw_pct_deliverble, '^[\s\p{Zs}]+|[\s\p{Zs}]+$', '', 'g') <> '') AND NOT coalesce((regexp_full_match(trim(raw_pct_deliverble), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_pct_deliverble) AS DOUBLE))), false)) AS unparsed_values FROM lines_read
