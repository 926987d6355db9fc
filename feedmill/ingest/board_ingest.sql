SELECT board_date, period_type, field_id, field_name, uid, screen_name, score, curr_rank, last_rank,
       rank_up_down
FROM {{captured_board_entries}} e
JOIN (SELECT capture_id, fetched_at FROM board_pages) USING (capture_id)
JOIN {{board_catalogue}} USING (board_date, period_type, field_id)
ANTI JOIN (SELECT * FROM {{board_completeness}} WHERE complete) USING (board_date, period_type, field_id)
ANTI JOIN stored_ranks USING (board_date, period_type, field_id, uid)
WHERE NOT newcomer AND uid IS NOT NULL AND screen_name IS NOT NULL AND score IS NOT NULL
  AND curr_rank IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY board_date, period_type, field_id, uid ORDER BY fetched_at, capture_id, e.position
) = 1
