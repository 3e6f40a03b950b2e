-- Reference result of latest_bars_upsert, appended to common.sql.
SELECT * FROM latest
