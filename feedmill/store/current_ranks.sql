SELECT * FROM stored_ranks
QUALIFY row_number() OVER (
    PARTITION BY board_date, period_type, field_id, uid ORDER BY crawled_at DESC
) = 1
