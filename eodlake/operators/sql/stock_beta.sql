-- Reference result of stock_beta, appended to common.sql.
, member_rets AS (
    SELECT m.sector, l.symbol, l.trade_date, l.daily_return_pct
    FROM latest l JOIN membership m USING (symbol) WHERE l.daily_return_pct IS NOT NULL
),
sec AS (SELECT sector, trade_date, avg(daily_return_pct) AS m FROM member_rets GROUP BY ALL)
SELECT p.symbol, p.sector, coalesce(s.days, 0) AS days, s.beta, s.correlation
FROM membership p LEFT JOIN (
    SELECT symbol, sector, count(*) AS days,
           CASE WHEN count(*) >= 60 AND var_samp(m) > 0 AND var_samp(daily_return_pct) > 0 THEN covar_samp(daily_return_pct, m) / var_samp(m) END AS beta,
           CASE WHEN count(*) >= 60 AND var_samp(m) > 0 AND var_samp(daily_return_pct) > 0 THEN corr(daily_return_pct, m) END AS correlation
    FROM member_rets JOIN sec USING (sector, trade_date) GROUP BY symbol, sector
) s USING (symbol, sector)
