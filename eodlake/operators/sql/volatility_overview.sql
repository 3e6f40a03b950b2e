-- Reference result of volatility_overview, appended to common.sql.
SELECT symbol, company_name, sector, overall_daily_volatility, total_return_pct, win_rate_pct, total_trading_days
FROM stocks WHERE overall_daily_volatility IS NOT NULL ORDER BY overall_daily_volatility DESC
