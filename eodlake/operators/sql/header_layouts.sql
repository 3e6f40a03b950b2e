-- Reference result of header_layouts, appended to common.sql.
SELECT f.header, count(*) AS members, CAST(coalesce(sum(n.n_lines), 0) AS BIGINT) AS lines,
       list_filter(['Date', 'Symbol', 'Prev Close', 'Open', 'High', 'Low', 'Last', 'Close', 'VWAP', 'Volume', 'Turnover', 'Trades', 'Deliverable Volume', '%Deliverble'], lambda x: NOT list_contains(string_split(f.header, ','), x)) AS missing_columns,
       list_filter(string_split(f.header, ','), lambda x: NOT list_contains(['Date', 'Symbol', 'Prev Close', 'Open', 'High', 'Low', 'Last', 'Close', 'VWAP', 'Volume', 'Turnover', 'Trades', 'Deliverable Volume', '%Deliverble'], x)) AS extra_columns
FROM bar_files f LEFT JOIN (SELECT member_id, count(*) AS n_lines FROM bar_lines GROUP BY member_id) n USING (member_id)
WHERE f.header IS NOT NULL GROUP BY f.header
