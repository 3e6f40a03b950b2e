-- Reference result of line_reconciliation, appended to common.sql.
, per_member AS (
    SELECT member_id, count(*) AS n_read,
           count(*) FILTER (WHERE s_date IS NOT NULL AND s_symbol IS NOT NULL AND s_symbol <> '') AS n_kept
    FROM fate GROUP BY member_id
)
SELECT f.archive_name,
       count(*) FILTER (WHERE m.member_id IS NOT NULL) AS members_read,
       count(*) FILTER (WHERE m.member_id IS NULL) AS members_skipped,
       CAST(coalesce(sum(p.n_read), 0) AS BIGINT) AS lines_read,
       CAST(coalesce(sum(p.n_kept), 0) AS BIGINT) AS lines_kept,
       CAST(coalesce(sum(p.n_read), 0) - coalesce(sum(p.n_kept), 0) AS BIGINT) AS lines_rejected
FROM bar_files f LEFT JOIN members_read m USING (member_id) LEFT JOIN per_member p ON p.member_id = m.member_id
GROUP BY f.archive_name
