-- Reference result of data_freshness, appended to common.sql.
SELECT symbol, max(trade_date) AS last_trade_date, max(received_at) AS last_received_at,
       CAST(date_diff('day', max(trade_date), (SELECT max(trade_date) FROM staged_src)) AS BIGINT) AS days_behind
FROM staged_src GROUP BY symbol
