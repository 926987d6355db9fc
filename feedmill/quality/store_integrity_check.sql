WITH children AS (
    SELECT c.*, if(c.depth = 1, p.created_at, h.created_at) AS parent_at
    FROM {{current_comments}} c
    LEFT JOIN {{current_posts}} p ON p.mid = c.parent_id
    LEFT JOIN {{current_comments}} h ON h.comment_id = c.parent_id AND h.depth = 1
    WHERE c.depth IN (1, 2)
)
SELECT if(depth = 1, 'post_missing', 'comment_missing') AS finding, comment_id AS record_id, uid
FROM children WHERE parent_at IS NULL
UNION ALL SELECT 'before_parent', comment_id, uid FROM children WHERE created_at < parent_at
UNION ALL SELECT 'author_unranked', mid, uid FROM {{current_posts}} ANTI JOIN stored_ranks USING (uid)
