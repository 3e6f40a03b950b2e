-- Reference result of weekday_effect, appended to common.sql.
SELECT CAST(isodow(trade_date) AS INTEGER) AS weekday, count(*) AS observations,
       CASE WHEN count(daily_return_pct) > 0 THEN sign(sum(CAST(round((daily_return_pct) * 10000) AS HUGEINT))) * ((2 * abs(sum(CAST(round((daily_return_pct) * 10000) AS HUGEINT))) + (count(daily_return_pct) * 1)) // (2 * (count(daily_return_pct) * 1))) / 10000.0 END AS avg_return_pct,
       (round((stddev_samp(daily_return_pct)) * 10000) / 10000.0) AS return_stddev,
       (round((count(*) FILTER (WHERE daily_return_pct >= 0) * 100.0 / count(*)) * 100) / 100.0) AS up_share_pct
FROM latest WHERE daily_return_pct IS NOT NULL GROUP BY ALL
