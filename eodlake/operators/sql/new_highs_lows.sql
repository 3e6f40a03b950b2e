-- Reference result of new_highs_lows, appended to common.sql.
SELECT trade_date,
       count(*) FILTER (WHERE elig) AS eligible,
       count(*) FILTER (WHERE elig AND close_price > hi) AS new_highs,
       count(*) FILTER (WHERE elig AND close_price < lo) AS new_lows
FROM (
    SELECT trade_date, close_price, max(close_price) OVER w AS hi, min(close_price) OVER w AS lo,
           close_price IS NOT NULL AND count(*) OVER w >= 252 AND max(close_price) OVER w IS NOT NULL AS elig
    FROM latest WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)
) GROUP BY trade_date
