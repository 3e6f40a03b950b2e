-- Reference result of stock_volatility, appended to common.sql.
SELECT * FROM stocks
