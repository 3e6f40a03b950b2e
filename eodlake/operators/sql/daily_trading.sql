-- Reference result of daily_trading, appended to common.sql.
SELECT * FROM daily
