-- Reference result of top_performers, appended to common.sql.
SELECT symbol, company_name, sector, total_return_pct, win_rate_pct, overall_daily_volatility,
       max_single_day_gain_pct, max_single_day_loss_pct
FROM stocks WHERE total_return_pct IS NOT NULL ORDER BY total_return_pct DESC, symbol LIMIT 15
