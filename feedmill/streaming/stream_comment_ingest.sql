SELECT * EXCLUDE (arrival) FROM {{unstored_comments}}
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival) = 1
