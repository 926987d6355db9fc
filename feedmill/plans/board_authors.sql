SELECT period_type, board_date, uid, count(DISTINCT field_id) AS boards, min(curr_rank) AS best_rank
FROM {{current_ranks}}
WHERE (period_type, board_date) IN (('week', '20220418'), ('month', '202203'))
GROUP BY ALL
