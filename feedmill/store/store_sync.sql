-- Rows crawled from 2022-04-15 to 2022-04-24 start out on both sides.
SELECT if(crawled_at < '2022-04-15', ours, theirs) AS target, * EXCLUDE (ours, theirs)
FROM (
    SELECT 'leaderboard' AS ours, 'my_boards' AS theirs,
           concat_ws('/', board_date, period_type, field_id, uid) AS record_key, uid, screen_name,
           NULL::VARCHAR AS content, NULL::BIGINT AS post_count, crawled_at
    FROM {{current_ranks}}
    UNION ALL
    SELECT 'edges', 'my_links', concat_ws('/', friendship, uid, id), uid, name, NULL, NULL, crawled_at
    FROM {{current_edges}}
    UNION ALL
    SELECT 'posts', 'my_posts', mid, uid, screen_name, content, NULL, crawled_at FROM {{current_posts}}
    UNION ALL
    SELECT 'comments_l' || depth, if(depth = 1, 'my_comments', 'my_replies'), comment_id, uid,
           screen_name, content, post_count, crawled_at
    FROM {{current_comments}} WHERE depth IN (1, 2)
)
WHERE crawled_at < '2022-04-15' OR crawled_at >= '2022-04-25'
