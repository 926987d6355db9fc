SELECT *, try_strptime(regexp_extract(board_date, '^\d{8}$'), '%Y%m%d')::DATE AS week_date
FROM {{current_ranks}}
WHERE period_type = 'week' AND week_date IS NOT NULL
