WITH placed AS (
    SELECT c.comment_id, c.depth, c.uid, c.created_at,
           if(c.depth = 1, c.comment_id, c.parent_id) AS first_comment_id,
           if(c.depth = 1, c.parent_id, h.parent_id) AS mid
    FROM {{current_comments}} c
    LEFT JOIN {{current_comments}} h ON h.comment_id = c.parent_id AND h.depth = 1
    WHERE c.depth IN (1, 2)
)
SELECT comment_id, depth, c.uid, first_comment_id, mid, p.uid AS author_uid, c.uid = p.uid AS by_author,
       row_number() OVER (
           PARTITION BY first_comment_id ORDER BY depth, c.created_at, comment_id
       )::INTEGER AS thread_position
FROM placed c LEFT JOIN {{current_posts}} p USING (mid)
