-- Reference result of turnover_per_share, appended to common.sql.
SELECT trade_date, symbol, turnover, volume,
       CASE WHEN volume IS NULL OR volume = 0 OR turnover IS NULL THEN NULL ELSE turnover / volume END AS avg_trade_price
FROM staged
