SELECT depth, parent_id,
       lag(floor_number, 1, 0) OVER (PARTITION BY depth, parent_id ORDER BY floor_number) + 1 AS gap_start,
       floor_number - 1 AS gap_end, gap_end - gap_start + 1 AS missing
FROM {{current_comments}}
WHERE floor_number >= 1
QUALIFY missing > 0
