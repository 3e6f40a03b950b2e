-- Reference result of monthly_bars_clean, appended to common.sql.
SELECT * FROM monthly_clean_ret
