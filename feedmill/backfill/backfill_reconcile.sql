WITH filed AS (
    SELECT 'edges' AS target, concat_ws('/', friendship, uid, id) AS record_key, crawl_date, path,
           record_no, ['name', 'created_at'] AS names, [name, created_at] AS texts
    FROM {{file_edge_rows}}
    UNION ALL
    SELECT 'posts', mid, crawl_date, path, record_no, ['uid', 'screen_name', 'created_at', 'content'],
           [uid::VARCHAR, screen_name, created_at::VARCHAR, content]
    FROM {{file_post_rows}}
    UNION ALL
    SELECT 'comments_l1', comment_id, crawl_date, path, record_no,
           ['uid', 'screen_name', 'created_at', 'content', 'mid'],
           [uid::VARCHAR, screen_name, created_at::VARCHAR, content, mid]
    FROM {{file_comment_rows}}
), newest AS (
    SELECT *, count(*) OVER (PARTITION BY target, record_key) AS file_rows FROM filed
    QUALIFY row_number() OVER (
        PARTITION BY target, record_key ORDER BY crawl_date DESC, path DESC, record_no DESC) = 1
), stored AS (
    SELECT 'edges' AS target, concat_ws('/', friendship, uid, id) AS record_key, [name, created_at] AS held
    FROM {{current_edges}}
    UNION ALL
    SELECT 'posts', mid, [uid::VARCHAR, screen_name, created_at::VARCHAR, content] FROM {{current_posts}}
    UNION ALL
    SELECT 'comments_l1', comment_id, [uid::VARCHAR, screen_name, created_at::VARCHAR, content, parent_id]
    FROM {{current_comments}}
), compared AS (
    SELECT *, list_filter(names, lambda name, i: coalesce(texts[i], '') <> coalesce(held[i], '')) AS unequal
    FROM newest LEFT JOIN stored USING (target, record_key)
)
SELECT target, record_key, file_rows, crawl_date,
       CASE WHEN held IS NULL THEN 'missing' WHEN len(unequal) > 0 THEN 'differs' ELSE 'same' END AS finding,
       if(finding = 'differs', array_to_string(unequal, ','), NULL) AS differing
FROM compared
