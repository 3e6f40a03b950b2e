-- Reference result of volume_spikes, appended to common.sql.
SELECT symbol, trade_date, volume, trailing_avg_volume, volume / trailing_avg_volume AS spike_ratio FROM (
    SELECT symbol, trade_date, volume,
           CASE WHEN count(*) OVER w >= 20 AND count(volume) OVER w * 2 >= 20 THEN avg(volume) OVER w END AS trailing_avg_volume
    FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
) WHERE volume IS NOT NULL AND trailing_avg_volume IS NOT NULL AND volume > 3 * trailing_avg_volume
