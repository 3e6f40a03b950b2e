-- Reference result of delivery_ratio_check, appended to common.sql.
SELECT * FROM (
    SELECT symbol, trade_date, volume, deliverable_volume, delivery_pct,
           CASE WHEN volume IS NULL OR volume = 0 OR deliverable_volume IS NULL THEN NULL
                ELSE CAST(deliverable_volume AS DOUBLE) / volume END AS computed_ratio,
           CASE WHEN volume IS NULL OR volume = 0 OR deliverable_volume IS NULL THEN NULL
                ELSE CAST(deliverable_volume AS DOUBLE) / volume END - delivery_pct AS difference
    FROM staged
) WHERE computed_ratio IS NOT NULL AND delivery_pct IS NOT NULL AND abs(difference) > 0.001
