-- Shared building blocks of the reference SQL (DuckDB dialect) over the
-- delivered tables bar_files, bar_lines and sector_map. Each query file is
-- appended to this WITH list.
WITH members_read AS (
    SELECT member_id, archive_name, received_at
    FROM bar_files
    WHERE header IS NOT NULL AND file_name LIKE '%.csv' AND file_name NOT LIKE '%/%'
),
lines_read AS (
    SELECT l.*, m.archive_name, m.received_at
    FROM bar_lines l JOIN members_read m USING (member_id)
    WHERE l.file_name LIKE '%.csv' AND l.file_name NOT LIKE '%/%'
),
raw AS (
    SELECT
        member_id, archive_name, file_name, line_no, received_at,
        raw_date, raw_symbol,
        CASE WHEN regexp_full_match(trim(raw_prev_close), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_prev_close) AS DOUBLE)) THEN TRY_CAST(trim(raw_prev_close) AS DOUBLE) END AS n_prev_close,
        CASE WHEN regexp_full_match(trim(raw_open), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_open) AS DOUBLE)) THEN TRY_CAST(trim(raw_open) AS DOUBLE) END AS n_open,
        CASE WHEN regexp_full_match(trim(raw_high), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_high) AS DOUBLE)) THEN TRY_CAST(trim(raw_high) AS DOUBLE) END AS n_high,
        CASE WHEN regexp_full_match(trim(raw_low), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_low) AS DOUBLE)) THEN TRY_CAST(trim(raw_low) AS DOUBLE) END AS n_low,
        CASE WHEN regexp_full_match(trim(raw_last), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_last) AS DOUBLE)) THEN TRY_CAST(trim(raw_last) AS DOUBLE) END AS n_last,
        CASE WHEN regexp_full_match(trim(raw_close), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_close) AS DOUBLE)) THEN TRY_CAST(trim(raw_close) AS DOUBLE) END AS n_close,
        CASE WHEN regexp_full_match(trim(raw_vwap), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_vwap) AS DOUBLE)) THEN TRY_CAST(trim(raw_vwap) AS DOUBLE) END AS n_vwap,
        CASE WHEN regexp_full_match(trim(raw_volume), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_volume) AS DOUBLE)) THEN TRY_CAST(trim(raw_volume) AS DOUBLE) END AS n_volume,
        CASE WHEN regexp_full_match(trim(raw_turnover), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_turnover) AS DOUBLE)) THEN TRY_CAST(trim(raw_turnover) AS DOUBLE) END AS n_turnover,
        CASE WHEN regexp_full_match(trim(raw_trades), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_trades) AS DOUBLE)) THEN TRY_CAST(trim(raw_trades) AS DOUBLE) END AS n_trades,
        CASE WHEN regexp_full_match(trim(raw_deliverable_volume), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_deliverable_volume) AS DOUBLE)) THEN TRY_CAST(trim(raw_deliverable_volume) AS DOUBLE) END AS n_deliverable_volume,
        CASE WHEN regexp_full_match(trim(raw_pct_deliverble), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(trim(raw_pct_deliverble) AS DOUBLE)) THEN TRY_CAST(trim(raw_pct_deliverble) AS DOUBLE) END AS n_pct_deliverble
    FROM lines_read
),
fate AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_date, '[\s\p{Zs}]*(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?[\s\p{Zs}]*')
             THEN TRY_CAST(
                 regexp_extract(raw_date, '(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 1) || '-' ||
                 lpad(regexp_extract(raw_date, '(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 2), 2, '0') || '-' ||
                 lpad(regexp_extract(raw_date, '(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 3), 2, '0') AS DATE)
        END AS s_date,
        regexp_replace(raw_symbol, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS s_symbol
    FROM raw
),
staged_src AS (
    SELECT
        member_id, archive_name, file_name, line_no, received_at,
        s_date AS trade_date,
        s_symbol AS symbol,
        n_prev_close AS prev_close_price,
        n_open AS open_price,
        n_high AS high_price,
        n_low AS low_price,
        n_last AS last_price,
        n_close AS close_price,
        n_vwap AS vwap,
        TRY_CAST(round_even(n_volume, 0) AS BIGINT) AS volume,
        n_turnover AS turnover,
        TRY_CAST(round_even(n_trades, 0) AS BIGINT) AS trades,
        TRY_CAST(round_even(n_deliverable_volume, 0) AS BIGINT) AS deliverable_volume,
        n_pct_deliverble AS delivery_pct,
        CASE WHEN n_prev_close > 0 AND n_close IS NOT NULL
             THEN round((n_close - n_prev_close) / n_prev_close * 100 * 10000) / 10000 END AS daily_return_pct,
        n_high - n_low AS price_range
    FROM fate
    WHERE s_date IS NOT NULL AND s_symbol IS NOT NULL AND s_symbol <> ''
),
staged AS (
    SELECT trade_date, symbol, prev_close_price, open_price, high_price, low_price, last_price,
           close_price, vwap, volume, turnover, trades, deliverable_volume, delivery_pct,
           daily_return_pct, price_range
    FROM staged_src
),
daily AS (
    SELECT s.trade_date, s.symbol, m.company_name, m.sector, s.open_price, s.high_price, s.low_price,
           s.close_price, s.prev_close_price, s.vwap, s.volume, s.turnover, s.trades,
           s.deliverable_volume, s.delivery_pct, s.daily_return_pct, s.price_range,
           CAST(year(s.trade_date) AS BIGINT) AS trade_year, CAST(month(s.trade_date) AS BIGINT) AS trade_month
    FROM staged s LEFT JOIN sector_map m ON s.symbol = m.symbol
),
latest AS (
    SELECT symbol, trade_date,
           arg_max_null(prev_close_price, (received_at, member_id, line_no)) AS prev_close_price,
           arg_max_null(open_price, (received_at, member_id, line_no)) AS open_price,
           arg_max_null(high_price, (received_at, member_id, line_no)) AS high_price,
           arg_max_null(low_price, (received_at, member_id, line_no)) AS low_price,
           arg_max_null(last_price, (received_at, member_id, line_no)) AS last_price,
           arg_max_null(close_price, (received_at, member_id, line_no)) AS close_price,
           arg_max_null(vwap, (received_at, member_id, line_no)) AS vwap,
           arg_max_null(volume, (received_at, member_id, line_no)) AS volume,
           arg_max_null(turnover, (received_at, member_id, line_no)) AS turnover,
           arg_max_null(trades, (received_at, member_id, line_no)) AS trades,
           arg_max_null(deliverable_volume, (received_at, member_id, line_no)) AS deliverable_volume,
           arg_max_null(delivery_pct, (received_at, member_id, line_no)) AS delivery_pct,
           arg_max_null(daily_return_pct, (received_at, member_id, line_no)) AS daily_return_pct,
           arg_max_null(price_range, (received_at, member_id, line_no)) AS price_range,
           arg_max_null(member_id, (received_at, member_id, line_no)) AS member_id,
           arg_max_null(received_at, (received_at, member_id, line_no)) AS received_at
    FROM staged_src
    GROUP BY symbol, trade_date
),
membership AS (
    SELECT DISTINCT symbol, sector FROM sector_map WHERE symbol IS NOT NULL AND sector IS NOT NULL
),
monthly_clean AS (
    SELECT symbol, CAST(year(trade_date) AS BIGINT) AS trade_year, CAST(month(trade_date) AS BIGINT) AS trade_month,
           arg_min_null(open_price, trade_date) AS month_open,
           arg_max_null(close_price, trade_date) AS month_close,
           count(*) AS trading_days,
           sum(turnover) AS total_turnover
    FROM latest
    GROUP BY ALL
),
monthly_clean_ret AS (
    SELECT symbol, trade_year, trade_month, month_open, month_close,
           CASE WHEN month_open > 0 AND month_close IS NOT NULL
                THEN round((month_close - month_open) / month_open * 100 * 10000) / 10000 END AS monthly_return_pct,
           trading_days, total_turnover
    FROM monthly_clean
)
,
monthly_perf AS (
    SELECT trade_year, trade_month, symbol, company_name, sector,
           first(open_price ORDER BY trade_date) AS month_open,
           last(close_price ORDER BY trade_date) AS month_close,
           max(high_price) AS month_high,
           min(low_price) AS month_low,
           CAST(sum(volume) AS BIGINT) AS total_volume,
           CASE WHEN count(volume) > 0 THEN sign(sum(CAST(round((volume) * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round((volume) * 1) AS HUGEINT))) + (count(volume) * 1)) // (2 * (count(volume) * 1))) / 1.0 END AS avg_daily_volume,
           sum(turnover) AS total_turnover,
           CAST(sum(trades) AS BIGINT) AS total_trades,
           CASE WHEN count(delivery_pct) > 0 THEN sign(sum(CAST(round((delivery_pct) * 100000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((delivery_pct) * 100000000) AS HUGEINT))) + (count(delivery_pct) * 10000)) // (2 * (count(delivery_pct) * 10000))) / 10000.0 END AS avg_delivery_pct,
           CASE WHEN count(daily_return_pct) > 0 THEN sign(sum(CAST(round((daily_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((daily_return_pct) * 10000) AS HUGEINT))) + (count(daily_return_pct) * 1)) // (2 * (count(daily_return_pct) * 1))) / 10000.0 END AS avg_daily_return_pct,
           (round((stddev_samp(daily_return_pct)) * 10000) / 10000.0) AS daily_return_stddev,
           count(*) AS trading_days,
           max(daily_return_pct) AS best_day_return_pct,
           min(daily_return_pct) AS worst_day_return_pct
    FROM daily
    GROUP BY ALL
),
monthly AS (
    SELECT *, CASE WHEN month_open > 0 AND month_close IS NOT NULL THEN (round(((month_close - month_open) / month_open * 100) * 10000) / 10000.0) END AS monthly_return_pct FROM monthly_perf
),
sector_months AS (
    SELECT trade_year, trade_month, sector,
           count(DISTINCT symbol) AS stock_count,
           CASE WHEN count(monthly_return_pct) > 0 THEN sign(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) + (count(monthly_return_pct) * 1)) // (2 * (count(monthly_return_pct) * 1))) / 10000.0 END AS avg_monthly_return_pct,
           CASE WHEN count(daily_return_stddev) > 0 THEN sign(sum(CAST(round((daily_return_stddev) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((daily_return_stddev) * 10000) AS HUGEINT))) + (count(daily_return_stddev) * 1)) // (2 * (count(daily_return_stddev) * 1))) / 10000.0 END AS avg_volatility,
           CAST(sum(total_volume) AS BIGINT) AS sector_total_volume,
           sum(total_turnover) AS sector_total_turnover,
           CASE WHEN count(avg_delivery_pct) > 0 THEN sign(sum(CAST(round((avg_delivery_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((avg_delivery_pct) * 10000) AS HUGEINT))) + (count(avg_delivery_pct) * 1)) // (2 * (count(avg_delivery_pct) * 1))) / 10000.0 END AS avg_delivery_pct,
           max(monthly_return_pct) AS best_stock_return_pct,
           min(monthly_return_pct) AS worst_stock_return_pct
    FROM monthly
    WHERE sector IS NOT NULL
    GROUP BY ALL
),
stock_agg AS (
    SELECT symbol, company_name, sector,
           count(*) AS total_trading_days,
           min(trade_date) AS first_trade_date,
           max(trade_date) AS last_trade_date,
           first(close_price ORDER BY trade_date) AS first_close,
           last(close_price ORDER BY trade_date) AS last_close,
           (round((stddev_samp(daily_return_pct)) * 10000) / 10000.0) AS overall_daily_volatility,
           CASE WHEN count(daily_return_pct) > 0 THEN sign(sum(CAST(round((daily_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((daily_return_pct) * 10000) AS HUGEINT))) + (count(daily_return_pct) * 1)) // (2 * (count(daily_return_pct) * 1))) / 10000.0 END AS avg_daily_return_pct,
           CASE WHEN count(volume) > 0 THEN sign(sum(CAST(round((volume) * 1) AS HUGEINT))) * ((2 * abs(sum(CAST(round((volume) * 1) AS HUGEINT))) + (count(volume) * 1)) // (2 * (count(volume) * 1))) / 1.0 END AS avg_daily_volume,
           CASE WHEN count(delivery_pct) > 0 THEN sign(sum(CAST(round((delivery_pct) * 100000000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((delivery_pct) * 100000000) AS HUGEINT))) + (count(delivery_pct) * 10000)) // (2 * (count(delivery_pct) * 10000))) / 10000.0 END AS avg_delivery_pct,
           max(daily_return_pct) AS max_single_day_gain_pct,
           min(daily_return_pct) AS max_single_day_loss_pct,
           max(high_price) AS all_time_high,
           min(low_price) AS all_time_low,
           count(CASE WHEN daily_return_pct < 0 THEN 1 END) AS negative_days,
           count(CASE WHEN daily_return_pct >= 0 THEN 1 END) AS positive_days
    FROM daily
    GROUP BY ALL
),
stocks AS (
    SELECT *, CASE WHEN first_close > 0 AND last_close IS NOT NULL THEN (round(((last_close - first_close) / first_close * 100) * 100) / 100.0) END AS total_return_pct,
           (round((positive_days * 100.0 / total_trading_days) * 100) / 100.0) AS win_rate_pct
    FROM stock_agg
)
