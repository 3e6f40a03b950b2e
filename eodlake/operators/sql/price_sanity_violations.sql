-- Reference result of price_sanity_violations, appended to common.sql.
SELECT symbol, trade_date, 'non_positive_price' AS rule, open_price, high_price, low_price, close_price, volume, deliverable_volume, delivery_pct FROM staged WHERE coalesce(open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0, false)
UNION ALL SELECT symbol, trade_date, 'high_below_low' AS rule, open_price, high_price, low_price, close_price, volume, deliverable_volume, delivery_pct FROM staged WHERE coalesce(high_price < low_price, false)
UNION ALL SELECT symbol, trade_date, 'open_outside_range' AS rule, open_price, high_price, low_price, close_price, volume, deliverable_volume, delivery_pct FROM staged WHERE coalesce(open_price < low_price OR open_price > high_price, false)
UNION ALL SELECT symbol, trade_date, 'close_outside_range' AS rule, open_price, high_price, low_price, close_price, volume, deliverable_volume, delivery_pct FROM staged WHERE coalesce(close_price < low_price OR close_price > high_price, false)
UNION ALL SELECT symbol, trade_date, 'delivery_above_volume' AS rule, open_price, high_price, low_price, close_price, volume, deliverable_volume, delivery_pct FROM staged WHERE coalesce(deliverable_volume > volume, false)
UNION ALL SELECT symbol, trade_date, 'delivery_pct_out_of_range' AS rule, open_price, high_price, low_price, close_price, volume, deliverable_volume, delivery_pct FROM staged WHERE coalesce(delivery_pct < 0 OR delivery_pct > 1, false)
