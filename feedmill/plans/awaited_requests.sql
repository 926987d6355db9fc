WITH profiles AS (
    SELECT uid FROM stored_ranks WHERE period_type = 'week' AND board_date = '20220418'
    EXCEPT SELECT uid FROM {{profile_ingest}}
), feeds AS (
    SELECT uid, start_date, end_date, coalesce(page, 1) AS page, coalesce(chunk, 0) AS chunk
    FROM {{pending_feeds}} LEFT JOIN {{next_feed_chunks}} USING (uid, start_date, end_date)
    WHERE ended IS NOT TRUE
), bodies AS (
    SELECT uid, mid FROM {{bodiless_items}} JOIN {{pending_feeds}} USING (uid, start_date, end_date)
), threads AS (
    SELECT stage, uid, depth, parent_id, coalesce(resume_cursor, -1) AS page_cursor
    FROM {{pending_threads}} LEFT JOIN {{comment_cursor_chains}} USING (depth, parent_id)
    WHERE coalesce(outcome, 'broken') = 'broken'
)
SELECT 'info' AS stage, uid, 'profile' AS kind, uid::VARCHAR AS subject, NULL::INT AS page,
       NULL::INT AS chunk, NULL::BIGINT AS page_cursor, count(capture_id) AS tries
FROM profiles LEFT JOIN profile_pages USING (uid) GROUP BY uid
UNION ALL
SELECT 'post', uid, 'feed', uid::VARCHAR, page, chunk, NULL, count(capture_id)
FROM feeds LEFT JOIN feed_pages USING (uid, start_date, end_date, page, chunk) GROUP BY uid, page, chunk
UNION ALL
SELECT 'post', uid, 'body', mid, NULL, NULL, NULL, count(capture_id)
FROM bodies LEFT JOIN long_texts USING (mid) GROUP BY uid, mid
UNION ALL
SELECT stage, uid, 'thread', parent_id, NULL, NULL, page_cursor, count(capture_id)
FROM threads LEFT JOIN comment_pages USING (depth, parent_id, page_cursor)
GROUP BY stage, uid, parent_id, page_cursor
