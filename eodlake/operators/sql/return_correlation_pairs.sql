-- Reference result of return_correlation_pairs, appended to common.sql.
, member_rets AS (
    SELECT m.sector, l.symbol, l.trade_date, l.daily_return_pct
    FROM latest l JOIN membership m USING (symbol) WHERE l.daily_return_pct IS NOT NULL
)
SELECT a.sector, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_days,
       CASE WHEN var_samp(a.daily_return_pct) > 0 AND var_samp(b.daily_return_pct) > 0
            THEN corr(a.daily_return_pct, b.daily_return_pct) END AS correlation
FROM member_rets a JOIN member_rets b ON a.sector = b.sector AND a.trade_date = b.trade_date AND a.symbol < b.symbol
GROUP BY ALL HAVING count(*) >= 60
