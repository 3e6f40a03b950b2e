-- Reference result of sector_analysis, appended to common.sql.
SELECT * FROM sector_months
