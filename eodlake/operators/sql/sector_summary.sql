-- Reference result of sector_summary, appended to common.sql.
SELECT sector,
       CASE WHEN count(avg_monthly_return_pct) > 0 THEN sign(sum(CAST(round((avg_monthly_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((avg_monthly_return_pct) * 10000) AS HUGEINT))) + (count(avg_monthly_return_pct) * 100)) // (2 * (count(avg_monthly_return_pct) * 100))) / 100.0 END AS avg_return,
       CASE WHEN count(avg_volatility) > 0 THEN sign(sum(CAST(round((avg_volatility) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((avg_volatility) * 10000) AS HUGEINT))) + (count(avg_volatility) * 1)) // (2 * (count(avg_volatility) * 1))) / 10000.0 END AS avg_volatility,
       (round((sum(sector_total_turnover)) * 1) / 1.0) AS total_turnover,
       count(DISTINCT (trade_year, trade_month)) AS months_tracked
FROM sector_months WHERE sector IS NOT NULL GROUP BY sector ORDER BY avg_return DESC NULLS LAST
