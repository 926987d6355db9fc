SELECT * FROM stored_posts
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY crawled_at DESC) = 1
