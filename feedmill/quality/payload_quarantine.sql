WITH captures AS (
    SELECT 'comment_pages' AS source_table, concat_ws(' ', depth, parent_id, page_cursor) AS request,
           capture_id, fetched_at, body, doc, good
    FROM {{read_comment_pages}}
    UNION ALL SELECT 'long_texts', mid, capture_id, fetched_at, body, doc, good FROM {{read_long_texts}}
    UNION ALL
    SELECT 'edge_pages', concat_ws(' ', friendship, uid, page), capture_id, fetched_at, body, doc, good
    FROM {{read_edge_pages}}
    UNION ALL
    SELECT 'board_pages', concat_ws(' ', board_date, period_type, field_id, page), capture_id,
           fetched_at, body, doc, good
    FROM {{read_board_pages}} WHERE page > 1
)
SELECT source_table, capture_id, fetched_at,
       CASE WHEN coalesce(body, '') = '' THEN 'no_body' WHEN doc IS NULL THEN 'not_json'
            WHEN (doc ->> 'ok') = '0' THEN 'refused' ELSE 'missing_data' END AS reason,
       bool_or(good) OVER (PARTITION BY source_table, request) AS recovered
FROM captures
QUALIFY NOT good
