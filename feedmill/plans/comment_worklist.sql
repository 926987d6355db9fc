SELECT p.mid, p.uid, p.created_at, count(c.comment_id) AS comments_stored
FROM {{posts_in_range}} p
JOIN {{pending_authors}} a ON a.uid = p.uid AND a.stage = 'first_comment'
LEFT JOIN {{current_comments}} c ON c.parent_id = p.mid AND c.depth = 1
GROUP BY ALL
