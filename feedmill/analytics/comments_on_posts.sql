SELECT c.*, p.uid AS author_uid, p.created_at AS posted_at
FROM {{current_comments}} c JOIN {{current_posts}} p ON p.mid = c.parent_id AND c.depth = 1
