WITH sightings AS (
    SELECT uid AS account_id, crawled_at, comment_id, screen_name, verified,
           followers_count AS follows, fans_count AS fans, post_count AS posts
    FROM stored_comments
    UNION ALL BY NAME
    SELECT id AS account_id, crawled_at, uid AS list_owner, friendship, name AS screen_name, verified,
           friends_count AS follows, followers_count AS fans, statuses_count AS posts
    FROM stored_edges
)
SELECT account_id, screen_name, verified, if(follows >= 0, follows, NULL) AS follows,
       if(fans >= 0, fans, NULL) AS fans, if(posts >= 0, posts, NULL) AS posts,
       count(DISTINCT screen_name) OVER account AS names,
       min(crawled_at) OVER account AS first_seen, max(crawled_at) OVER account AS last_seen
FROM sightings
WINDOW account AS (PARTITION BY account_id)
QUALIFY row_number() OVER (
    account ORDER BY crawled_at DESC, list_owner DESC NULLS LAST, friendship DESC, comment_id DESC
) = 1
