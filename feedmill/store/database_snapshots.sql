SELECT *, if(crawl_date >= DATE '2022-04-20', 1, 2) AS export_no
FROM (
    SELECT 'profiles' AS target, uid::VARCHAR AS record_id, uid, screen_name, fans_num AS popularity, crawl_date
    FROM {{file_profile_rows}}
    UNION ALL SELECT 'edges', id::VARCHAR, uid, name, followers_count, crawl_date FROM {{file_edge_rows}}
    UNION ALL SELECT 'posts', mid, uid, screen_name, like_count, crawl_date FROM {{file_post_rows}}
    UNION ALL
    SELECT 'comments_l1', comment_id, uid, screen_name, like_count, crawl_date FROM {{file_comment_rows}}
)
