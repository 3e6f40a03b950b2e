-- Reference result of sector_daily_index, appended to common.sql.
, member_rets AS (
    SELECT m.sector, l.symbol, l.trade_date, l.daily_return_pct
    FROM latest l JOIN membership m USING (symbol) WHERE l.daily_return_pct IS NOT NULL
)
SELECT sector, trade_date, members, sector_return_pct,
       product(1 + sector_return_pct / 100) OVER (PARTITION BY sector ORDER BY trade_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS index_level
FROM (SELECT sector, trade_date, count(*) AS members, avg(daily_return_pct) AS sector_return_pct FROM member_rets GROUP BY ALL)
