-- Reference result of unmatched_symbols, appended to common.sql.
SELECT symbol, count(*) AS bars, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date
FROM staged WHERE symbol NOT IN (SELECT symbol FROM sector_map WHERE symbol IS NOT NULL) GROUP BY symbol
