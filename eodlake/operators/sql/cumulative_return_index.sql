-- Reference result of cumulative_return_index, appended to common.sql.
SELECT symbol, trade_date, growth_index, (growth_index - 1) * 100 AS cumulative_return_pct FROM (
    SELECT symbol, trade_date,
           product(1 + coalesce(daily_return_pct, 0.0) / 100) OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS growth_index
    FROM latest
)
