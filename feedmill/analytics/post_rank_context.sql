SELECT mid, p.uid, created_at, board_date, field_id, curr_rank, score
FROM {{current_posts}} p
LEFT JOIN {{weekly_standings}} s ON s.uid = p.uid AND week_date + 7 <= created_at::DATE
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY week_date DESC, curr_rank, field_id) = 1
