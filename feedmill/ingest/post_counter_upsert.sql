WITH changes AS (
    SELECT i.*, fetched_at FROM {{feed_items}} i JOIN feed_pages USING (capture_id)
    WHERE NOT pinned AND mid IS NOT NULL AND screen_name IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY mid ORDER BY fetched_at DESC, capture_id DESC, item_no DESC
    ) = 1
), applied AS (
    SELECT mid, coalesce(p.uid, c.uid) AS uid, coalesce(p.created_at, c.created_at) AS created_at,
           c.forward_count, c.comment_count, c.like_count, c.fetched_at AS crawled_at,
           if(p.uid IS NULL, 'inserted', 'updated') AS action
    FROM changes c LEFT JOIN {{current_posts}} p USING (mid)
    WHERE p.uid IS NULL OR c.fetched_at > p.crawled_at
)
SELECT * FROM applied
UNION ALL
SELECT mid, uid, created_at, forward_count, comment_count, like_count, crawled_at, 'kept'
FROM {{current_posts}} ANTI JOIN applied USING (mid)
