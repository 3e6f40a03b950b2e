-- Reference result of split_adjusted_prices, appended to common.sql.
, linked AS (
    SELECT symbol, trade_date, close_price,
           CASE WHEN prev_close_price > 0 AND lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) > 0
                THEN prev_close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) ELSE 1.0 END AS link
    FROM latest
),
factored AS (
    SELECT symbol, trade_date, close_price,
           coalesce(product(link) OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0) AS adj_factor
    FROM linked
)
SELECT symbol, trade_date, close_price, adj_factor, close_price * adj_factor AS adjusted_close FROM factored
