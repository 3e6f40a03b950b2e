-- Reference result of prev_close_breaks, appended to common.sql.
, days AS (
    SELECT symbol, trade_date, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prior_trade_date
    FROM (SELECT DISTINCT symbol, trade_date FROM staged)
),
closes AS (SELECT DISTINCT symbol, trade_date, close_price FROM staged WHERE close_price IS NOT NULL),
claims AS (SELECT DISTINCT symbol, trade_date, prev_close_price FROM staged WHERE prev_close_price IS NOT NULL)
SELECT c.symbol, c.trade_date, c.prev_close_price, d.prior_trade_date,
       min(p.close_price) AS prior_close_min, max(p.close_price) AS prior_close_max,
       CASE WHEN c.prev_close_price = 0 THEN NULL ELSE max(p.close_price) / c.prev_close_price END AS ratio
FROM claims c JOIN days d USING (symbol, trade_date)
JOIN closes p ON p.symbol = c.symbol AND p.trade_date = d.prior_trade_date
GROUP BY c.symbol, c.trade_date, c.prev_close_price, d.prior_trade_date
HAVING count(*) FILTER (WHERE p.close_price = c.prev_close_price) = 0
