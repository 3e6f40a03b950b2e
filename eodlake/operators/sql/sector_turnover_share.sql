-- Reference result of sector_turnover_share, appended to common.sql.
, market AS (SELECT trade_year, trade_month, sum(total_turnover) AS mt FROM monthly_clean_ret GROUP BY ALL),
sec AS (
    SELECT c.trade_year, c.trade_month, m.sector, sum(c.total_turnover) AS sector_turnover
    FROM monthly_clean_ret c JOIN membership m USING (symbol) GROUP BY ALL
)
SELECT s.trade_year, s.trade_month, s.sector, s.sector_turnover,
       CASE WHEN mk.mt IS NULL OR mk.mt = 0 THEN NULL ELSE (round((s.sector_turnover * 100 / mk.mt) * 10000) / 10000.0) END AS share_pct
FROM sec s JOIN market mk USING (trade_year, trade_month)
