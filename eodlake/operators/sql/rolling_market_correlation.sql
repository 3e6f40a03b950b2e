-- Reference result of rolling_market_correlation, appended to common.sql.
, rets AS (SELECT symbol, trade_date, daily_return_pct FROM latest WHERE daily_return_pct IS NOT NULL),
mkt AS (SELECT trade_date, avg(daily_return_pct) AS m FROM rets GROUP BY trade_date),
w AS (
    SELECT r.symbol, r.trade_date, count(*) OVER win AS window_days,
           corr(r.daily_return_pct, k.m) OVER win AS c,
           var_samp(r.daily_return_pct) OVER win AS vx, var_samp(k.m) OVER win AS vm
    FROM rets r JOIN mkt k USING (trade_date)
    WINDOW win AS (PARTITION BY r.symbol ORDER BY r.trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date, window_days, CASE WHEN window_days = 63 AND vx > 0 AND vm > 0 THEN c END AS correlation
FROM w
