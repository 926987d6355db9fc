SELECT mid, uid, screen_name, created_at, app_source, pictures, content, content_topics, urls,
       forward_count, comment_count, like_count
FROM {{unstored_items}}
WHERE start_date = '2022-04-29' AND end_date = '2022-05-01'
  AND uid IN (SELECT uid FROM {{pending_authors}} WHERE stage = 'post')
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY fetched_at, capture_id, item_no) = 1
