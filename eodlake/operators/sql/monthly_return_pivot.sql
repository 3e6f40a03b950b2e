-- Reference result of monthly_return_pivot, appended to common.sql.
SELECT symbol, trade_year, max(monthly_return_pct) FILTER (WHERE trade_month = 1) AS m01, max(monthly_return_pct) FILTER (WHERE trade_month = 2) AS m02, max(monthly_return_pct) FILTER (WHERE trade_month = 3) AS m03, max(monthly_return_pct) FILTER (WHERE trade_month = 4) AS m04, max(monthly_return_pct) FILTER (WHERE trade_month = 5) AS m05, max(monthly_return_pct) FILTER (WHERE trade_month = 6) AS m06, max(monthly_return_pct) FILTER (WHERE trade_month = 7) AS m07, max(monthly_return_pct) FILTER (WHERE trade_month = 8) AS m08, max(monthly_return_pct) FILTER (WHERE trade_month = 9) AS m09, max(monthly_return_pct) FILTER (WHERE trade_month = 10) AS m10, max(monthly_return_pct) FILTER (WHERE trade_month = 11) AS m11, max(monthly_return_pct) FILTER (WHERE trade_month = 12) AS m12
FROM monthly_clean_ret GROUP BY symbol, trade_year
