-- Reference result of dashboard_extracts, appended to common.sql.
SELECT 'mart_monthly_performance' AS extract_name, (SELECT count(*) FROM monthly) AS row_count
UNION ALL SELECT 'mart_sector_analysis', (SELECT count(*) FROM sector_months)
UNION ALL SELECT 'mart_stock_volatility', (SELECT count(*) FROM stocks)
UNION ALL SELECT 'stock_metadata', (SELECT count(*) FROM sector_map)
UNION ALL SELECT 'sector_monthly_returns', (SELECT count(*) FROM sector_months WHERE sector IS NOT NULL)
UNION ALL SELECT 'volatility_overview', (SELECT count(*) FROM stocks WHERE overall_daily_volatility IS NOT NULL)
UNION ALL SELECT 'top_performers', (SELECT least(15, count(*)) FROM stocks WHERE total_return_pct IS NOT NULL)
UNION ALL SELECT 'sector_summary', (SELECT count(DISTINCT sector) FROM sector_months WHERE sector IS NOT NULL)
