-- Reference result of return_histogram, appended to common.sql.
, member_rets AS (
    SELECT m.sector, l.symbol, l.trade_date, l.daily_return_pct
    FROM latest l JOIN membership m USING (symbol) WHERE l.daily_return_pct IS NOT NULL
)
SELECT sector, CAST(floor(daily_return_pct / 0.5) * 0.5 AS DOUBLE) AS bucket_start, count(*) AS bars
FROM member_rets GROUP BY ALL
