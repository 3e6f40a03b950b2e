-- Reference result of symbol_coverage, appended to common.sql.
, present AS (SELECT DISTINCT symbol, trade_date FROM staged),
calendar AS (SELECT DISTINCT trade_date FROM staged),
spans AS (SELECT symbol, min(trade_date) AS f, max(trade_date) AS l FROM present GROUP BY symbol),
market AS (
    SELECT s.symbol, CAST(year(c.trade_date) AS BIGINT) AS trade_year, count(*) AS market_days
    FROM spans s JOIN calendar c ON c.trade_date >= s.f AND c.trade_date <= s.l GROUP BY ALL
),
traded AS (SELECT symbol, CAST(year(trade_date) AS BIGINT) AS trade_year, count(*) AS days_traded FROM present GROUP BY ALL)
SELECT m.symbol, m.trade_year, m.market_days, coalesce(t.days_traded, 0) AS days_traded,
       m.market_days - coalesce(t.days_traded, 0) AS missing_days,
       round(coalesce(t.days_traded, 0) * 100.0 / m.market_days * 100) / 100.0 AS coverage_pct
FROM market m LEFT JOIN traded t USING (symbol, trade_year)
