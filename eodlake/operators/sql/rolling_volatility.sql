-- Reference result of rolling_volatility, appended to common.sql.
SELECT symbol, trade_date,
       count(daily_return_pct) OVER w AS window_returns, stddev_samp(daily_return_pct) OVER w AS rolling_stddev
FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
