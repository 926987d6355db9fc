SELECT uid, first(field_name ORDER BY curr_rank, field_id) AS field_name
FROM {{current_ranks}}
WHERE period_type = 'week' AND board_date = '20220418'
GROUP BY uid
