-- Reference result of sector_rotation, appended to common.sql.
, member_months AS (
    SELECT c.*, m.sector FROM monthly_clean_ret c JOIN membership m USING (symbol) WHERE c.monthly_return_pct IS NOT NULL
),
sector_ret AS (
    SELECT trade_year, trade_month, sector, CASE WHEN count(monthly_return_pct) > 0 THEN sign(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) + (count(monthly_return_pct) * 1)) // (2 * (count(monthly_return_pct) * 1))) / 10000.0 END AS sector_return_pct
    FROM member_months GROUP BY ALL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY trade_year, trade_month ORDER BY sector_return_pct DESC) AS sector_rank FROM sector_ret
)
SELECT r.trade_year, r.trade_month, r.sector, r.sector_return_pct, r.sector_rank, p.sector_rank AS prev_rank,
       p.sector_rank - r.sector_rank AS rank_change
FROM ranked r LEFT JOIN ranked p ON p.sector = r.sector AND p.trade_year * 12 + p.trade_month + 1 = r.trade_year * 12 + r.trade_month
