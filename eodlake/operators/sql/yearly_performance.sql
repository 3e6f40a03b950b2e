-- Reference result of yearly_performance, appended to common.sql.
SELECT symbol, trade_year, year_open, year_close, year_high, year_low, trading_days,
       CASE WHEN year_open > 0 AND year_close IS NOT NULL THEN (round(((year_close - year_open) / year_open * 100) * 10000) / 10000.0) END AS yearly_return_pct, return_stddev
FROM (
    SELECT symbol, CAST(year(trade_date) AS BIGINT) AS trade_year,
           arg_min_null(open_price, trade_date) AS year_open, arg_max_null(close_price, trade_date) AS year_close,
           max(high_price) AS year_high, min(low_price) AS year_low, count(*) AS trading_days,
           (round((stddev_samp(daily_return_pct)) * 10000) / 10000.0) AS return_stddev
    FROM latest GROUP BY ALL
)
