-- Reference result of month_of_year_seasonality, appended to common.sql.
, member_months AS (
    SELECT c.*, m.sector FROM monthly_clean_ret c JOIN membership m USING (symbol) WHERE c.monthly_return_pct IS NOT NULL
),
sector_ret AS (
    SELECT trade_year, trade_month, sector, CASE WHEN count(monthly_return_pct) > 0 THEN sign(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) + (count(monthly_return_pct) * 1)) // (2 * (count(monthly_return_pct) * 1))) / 10000.0 END AS sector_return_pct
    FROM member_months GROUP BY ALL
)
SELECT sector, trade_month, count(*) AS observations, CASE WHEN count(monthly_return_pct) > 0 THEN sign(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((monthly_return_pct) * 10000) AS HUGEINT))) + (count(monthly_return_pct) * 1)) // (2 * (count(monthly_return_pct) * 1))) / 10000.0 END AS avg_return_pct,
       (round((count(*) FILTER (WHERE monthly_return_pct > 0) * 100.0 / count(*)) * 100) / 100.0) AS positive_share_pct,
       count(DISTINCT trade_year) AS years
FROM member_months GROUP BY ALL
