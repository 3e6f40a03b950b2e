-- Reference result of rolling_sharpe, appended to common.sql.
SELECT symbol, trade_date,
       CASE WHEN count(*) OVER w = 63 AND count(daily_return_pct) OVER w >= 2 AND stddev_samp(daily_return_pct) OVER w > 0
            THEN avg(daily_return_pct) OVER w / stddev_samp(daily_return_pct) OVER w * sqrt(252) END AS sharpe
FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
