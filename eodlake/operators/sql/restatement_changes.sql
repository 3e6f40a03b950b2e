-- Reference result of restatement_changes, appended to common.sql.
SELECT * FROM (
    SELECT symbol, trade_date,
           arg_min_null(close_price, (received_at, member_id, line_no)) AS first_close,
           arg_max_null(close_price, (received_at, member_id, line_no)) AS latest_close,
           arg_min_null(volume, (received_at, member_id, line_no)) AS first_volume,
           arg_max_null(volume, (received_at, member_id, line_no)) AS latest_volume,
           arg_min_null(member_id, (received_at, member_id, line_no)) AS first_member_id,
           arg_max_null(member_id, (received_at, member_id, line_no)) AS latest_member_id
    FROM staged_src GROUP BY symbol, trade_date
) WHERE first_close IS DISTINCT FROM latest_close OR first_volume IS DISTINCT FROM latest_volume
