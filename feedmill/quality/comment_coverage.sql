SELECT p.mid, p.uid, if(p.comment_count >= 0, p.comment_count, NULL) AS declared,
       count(DISTINCT c.comment_id) AS comments, count(r.comment_id) AS replies,
       if(declared IS NULL, NULL, greatest(declared - comments - replies, 0)) AS missing,
       (comments + replies) / nullif(declared, 0) AS coverage
FROM {{current_posts}} p
LEFT JOIN {{current_comments}} c ON c.parent_id = p.mid AND c.depth = 1
LEFT JOIN {{current_comments}} r ON r.parent_id = c.comment_id AND r.depth = 2
GROUP BY p.mid, p.uid, p.comment_count
