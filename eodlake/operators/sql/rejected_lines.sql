-- Reference result of rejected_lines, appended to common.sql.
SELECT member_id, file_name, line_no,
       CASE WHEN s_date IS NULL THEN 'unparsed_date' ELSE 'missing_symbol' END AS reason, raw_date, raw_symbol
FROM fate WHERE s_date IS NULL OR s_symbol IS NULL OR s_symbol = ''
