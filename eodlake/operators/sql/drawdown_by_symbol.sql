-- Reference result of drawdown_by_symbol, appended to common.sql.
, peaks AS (
    SELECT symbol, trade_date, close_price,
           max(close_price) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM latest WHERE close_price > 0
),
dd AS (SELECT *, close_price / peak - 1 AS drawdown FROM peaks),
worst AS (SELECT symbol, min(drawdown) AS min_dd FROM dd GROUP BY symbol),
trough AS (
    SELECT d.symbol, min(d.trade_date) AS trough_date, w.min_dd
    FROM dd d JOIN worst w ON d.symbol = w.symbol AND d.drawdown = w.min_dd GROUP BY d.symbol, w.min_dd
)
SELECT t.symbol, (round((t.min_dd * 100) * 10000) / 10000.0) AS max_drawdown_pct,
       (SELECT max(p.trade_date) FROM dd p, dd tr WHERE p.symbol = t.symbol AND tr.symbol = t.symbol
           AND tr.trade_date = t.trough_date AND p.trade_date <= t.trough_date AND p.close_price = tr.peak) AS peak_date,
       t.trough_date
FROM trough t
