SELECT parent_id AS mid, * EXCLUDE (depth, parent_id, arrival)
FROM {{unstored_comments}}
WHERE depth = 1 AND parent_id IN (SELECT mid FROM {{comment_worklist}})
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival) = 1
