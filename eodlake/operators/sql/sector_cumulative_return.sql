-- Reference result of sector_cumulative_return, appended to common.sql.
, member_months AS (
    SELECT c.*, m.sector FROM monthly_clean_ret c JOIN membership m USING (symbol) WHERE c.monthly_return_pct IS NOT NULL
),
sector_ret AS (
    SELECT trade_year, trade_month, sector, CASE WHEN count(monthly_return_pct) > 0 THEN sign(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) + (count(monthly_return_pct) * 1)) // (2 * (count(monthly_return_pct) * 1))) / 10000.0 END AS sector_return_pct
    FROM member_months GROUP BY ALL
)
SELECT trade_year, trade_month, sector, sector_return_pct,
       (product(1 + sector_return_pct / 100) OVER (PARTITION BY sector ORDER BY trade_year, trade_month
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1) * 100 AS cumulative_return_pct
FROM sector_ret
