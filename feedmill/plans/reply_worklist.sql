SELECT c.comment_id, p.mid, p.uid AS author_uid, count(r.comment_id) AS replies_stored,
       if(c.reply_count >= 0, greatest(c.reply_count - replies_stored, 0), NULL) AS replies_missing
FROM {{posts_in_range}} p
JOIN {{pending_authors}} a ON a.uid = p.uid AND a.stage = 'second_comment'
JOIN {{current_comments}} c ON c.parent_id = p.mid AND c.depth = 1
LEFT JOIN {{current_comments}} r ON r.parent_id = c.comment_id AND r.depth = 2
GROUP BY c.comment_id, p.mid, p.uid, c.reply_count
