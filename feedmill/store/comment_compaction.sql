SELECT comment_id, depth, parent_id, created_at, uid, screen_name, content, like_count, crawled_at,
       first_crawled_at, copies
FROM {{current_comments}}
JOIN (
    SELECT comment_id, min(crawled_at) AS first_crawled_at, count(*) AS copies
    FROM stored_comments GROUP BY comment_id
) USING (comment_id)
