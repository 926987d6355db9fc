SELECT comment_id, depth, parent_id, date_trunc('second', created_at) AS created_at, uid,
       screen_name, coalesce(content, '') AS content, like_count
FROM {{current_comments}}
