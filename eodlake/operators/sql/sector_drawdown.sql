-- Reference result of sector_drawdown, appended to common.sql.
, member_rets AS (
    SELECT m.sector, l.symbol, l.trade_date, l.daily_return_pct
    FROM latest l JOIN membership m USING (symbol) WHERE l.daily_return_pct IS NOT NULL
),
idx AS (
    SELECT sector, trade_date,
           product(1 + sector_return_pct / 100) OVER (PARTITION BY sector ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM (SELECT sector, trade_date, avg(daily_return_pct) AS sector_return_pct FROM member_rets GROUP BY ALL)
),
peaks AS (
    SELECT sector, trade_date, v,
           max(v) OVER (PARTITION BY sector ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM idx WHERE v > 0
),
dd AS (SELECT *, v / peak - 1 AS drawdown FROM peaks),
worst AS (SELECT sector, min(drawdown) AS min_dd FROM dd GROUP BY sector),
trough AS (
    SELECT d.sector, min(d.trade_date) AS trough_date, w.min_dd
    FROM dd d JOIN worst w ON d.sector = w.sector AND d.drawdown = w.min_dd GROUP BY d.sector, w.min_dd
)
SELECT t.sector, (round((t.min_dd * 100) * 10000) / 10000.0) AS max_drawdown_pct,
       (SELECT max(p.trade_date) FROM dd p, dd tr WHERE p.sector = t.sector AND tr.sector = t.sector
           AND tr.trade_date = t.trough_date AND p.trade_date <= t.trough_date AND p.v = tr.peak) AS peak_date,
       t.trough_date
FROM trough t
