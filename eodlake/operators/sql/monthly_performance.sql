-- Reference result of monthly_performance, appended to common.sql.
SELECT * FROM monthly
