-- Reference result of trading_day_gaps, appended to common.sql.
, present AS (SELECT DISTINCT symbol, trade_date FROM staged),
calendar AS (SELECT DISTINCT trade_date FROM staged),
spans AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM present GROUP BY symbol)
SELECT s.symbol, c.trade_date AS missing_date
FROM spans s JOIN calendar c ON c.trade_date > s.f AND c.trade_date < s.l
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.symbol = s.symbol AND p.trade_date = c.trade_date)
