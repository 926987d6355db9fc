WITH answers AS (
    SELECT c.uid AS from_uid, p.uid AS to_uid, c.depth, c.created_at
    FROM {{current_comments}} c JOIN {{current_posts}} p ON c.depth = 1 AND p.mid = c.parent_id
    UNION ALL
    SELECT c.uid, p.uid, c.depth, c.created_at
    FROM {{current_comments}} c
    JOIN {{current_comments}} p ON c.depth = 2 AND p.depth = 1 AND p.comment_id = c.parent_id
), ties AS (
    SELECT from_uid, to_uid, count(*) FILTER (depth = 1) AS comments, count(*) FILTER (depth = 2) AS replies,
           count(DISTINCT created_at::DATE) AS active_days, min(created_at) AS first_at,
           max(created_at) AS last_at
    FROM answers WHERE from_uid <> to_uid GROUP BY ALL
)
SELECT t.*, coalesce(back.comments + back.replies, 0) AS returned, l.follower IS NOT NULL AS follows
FROM ties t
LEFT JOIN ties back ON back.from_uid = t.to_uid AND back.to_uid = t.from_uid
LEFT JOIN {{follow_graph}} l ON l.follower = t.from_uid AND l.followed = t.to_uid
