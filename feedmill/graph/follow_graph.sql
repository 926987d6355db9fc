WITH links AS (
    SELECT follower, followed, if(count(DISTINCT friendship) = 2, 'both', min(friendship)) AS seen_in,
           min(crawled_at) AS first_seen
    FROM (
        SELECT id AS follower, uid AS followed, friendship, crawled_at
        FROM stored_edges WHERE friendship = 'fans'
        UNION ALL SELECT uid, id, friendship, crawled_at FROM stored_edges WHERE friendship = 'followers'
    )
    WHERE follower <> followed
    GROUP BY ALL
)
SELECT l.*, back.follower IS NOT NULL AS mutual
FROM links l LEFT JOIN links back ON back.follower = l.followed AND back.followed = l.follower
