SELECT parent_id AS first_comment_id, * EXCLUDE (depth, parent_id, arrival)
FROM {{unstored_comments}}
WHERE depth = 2 AND parent_id IN (SELECT comment_id FROM {{reply_worklist}})
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival) = 1
