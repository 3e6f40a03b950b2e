-- Reference result of duplicate_bars, appended to common.sql.
SELECT symbol, trade_date, count(*) AS copies, count(DISTINCT member_id) AS members,
       count(DISTINCT close_price) AS close_values, count(DISTINCT volume) AS volume_values
FROM staged_src GROUP BY symbol, trade_date HAVING count(*) > 1
