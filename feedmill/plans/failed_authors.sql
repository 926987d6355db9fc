WITH thread_authors AS (
    SELECT 1 AS depth, mid AS parent_id, uid FROM {{current_posts}}
    UNION ALL
    SELECT 2, c.comment_id, p.uid
    FROM {{current_comments}} c JOIN {{current_posts}} p ON p.mid = c.parent_id AND c.depth = 1
), captures AS (
    SELECT 'info' AS stage, uid, '' AS request, fetched_at,
           main_page IS NOT NULL AND info_page IS NOT NULL AS good
    FROM profile_pages
    UNION ALL
    SELECT 'friend', uid, concat_ws(' ', friendship, page), fetched_at, good FROM {{read_edge_pages}}
    UNION ALL
    SELECT 'post', uid, concat_ws(' ', start_date, end_date, page, chunk), fetched_at,
           coalesce(ends_with(body, '</script>'), false)
    FROM feed_pages
    UNION ALL
    SELECT if(depth = 1, 'first_comment', 'second_comment'), uid,
           concat_ws(' ', parent_id, page_cursor), fetched_at, good
    FROM {{read_comment_pages}} JOIN thread_authors USING (depth, parent_id)
)
SELECT stage, uid, count(DISTINCT request) AS lost_requests, count(*) AS tries,
       max(fetched_at) AS last_tried_at
FROM (SELECT * FROM captures QUALIFY NOT bool_or(good) OVER (PARTITION BY stage, uid, request))
GROUP BY ALL
