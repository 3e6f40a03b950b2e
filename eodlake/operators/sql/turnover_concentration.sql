-- Reference result of turnover_concentration, appended to common.sql.
, m AS (SELECT trade_year, trade_month, symbol, total_turnover FROM monthly_clean_ret WHERE total_turnover IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY trade_year, trade_month ORDER BY total_turnover DESC, symbol) AS rk FROM m
),
agg AS (
    SELECT trade_year, trade_month, count(*) AS symbols, sum(total_turnover) AS total_turnover,
           sum(total_turnover * total_turnover) AS sq,
           sum(total_turnover) FILTER (WHERE rk <= 5) AS top
    FROM ranked GROUP BY ALL
)
SELECT trade_year, trade_month, symbols, total_turnover,
       CASE WHEN total_turnover = 0 THEN NULL ELSE sq / (total_turnover * total_turnover) END AS hhi,
       CASE WHEN sq = 0 OR total_turnover = 0 THEN NULL ELSE (total_turnover * total_turnover) / sq END AS effective_symbols,
       CASE WHEN total_turnover = 0 THEN NULL ELSE top * 100 / total_turnover END AS top_share_pct
FROM agg
