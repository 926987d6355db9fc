SELECT * FROM stored_comments
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC) = 1
