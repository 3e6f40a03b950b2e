-- Reference result of weekly_bars, appended to common.sql.
SELECT symbol, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
       arg_min_null(open_price, trade_date) AS week_open, max(high_price) AS week_high, min(low_price) AS week_low,
       arg_max_null(close_price, trade_date) AS week_close, CAST(sum(volume) AS BIGINT) AS week_volume,
       sum(turnover) AS week_turnover, count(*) AS bars
FROM latest GROUP BY ALL
