-- Reference result of rolling_beta, appended to common.sql.
, member_rets AS (
    SELECT m.sector, l.symbol, l.trade_date, l.daily_return_pct
    FROM latest l JOIN membership m USING (symbol) WHERE l.daily_return_pct IS NOT NULL
),
sec AS (SELECT sector, trade_date, avg(daily_return_pct) AS m FROM member_rets GROUP BY ALL),
w AS (
    SELECT r.symbol, r.sector, r.trade_date,
           count(*) OVER win AS window_days,
           covar_samp(r.daily_return_pct, s.m) OVER win AS cov,
           var_samp(s.m) OVER win AS vm
    FROM member_rets r JOIN sec s USING (sector, trade_date)
    WINDOW win AS (PARTITION BY r.symbol, r.sector ORDER BY r.trade_date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW)
)
SELECT symbol, sector, trade_date, window_days,
       CASE WHEN window_days = 63 AND vm > 0 THEN cov / vm END AS beta
FROM w
