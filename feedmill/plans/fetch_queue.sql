WITH boards AS (
    SELECT * FROM (
        SELECT *, unnest(range(1, 6)) AS page FROM (
            SELECT board_date, period_type, field_id FROM {{board_catalogue}}
            UNION SELECT board_date, period_type, field_id FROM board_pages
            UNION SELECT board_date, period_type, field_id FROM stored_ranks
        )
        UNION SELECT board_date, period_type, field_id, page FROM board_pages
        EXCEPT SELECT board_date, period_type, field_id, page FROM {{read_board_pages}} WHERE good
    ) ANTI JOIN (SELECT * FROM {{board_completeness}} WHERE complete)
        USING (board_date, period_type, field_id)
), profiles AS (
    SELECT uid FROM stored_ranks WHERE period_type = 'week' AND board_date = '20220418'
    UNION SELECT uid FROM profile_pages
    EXCEPT SELECT uid FROM {{profile_ingest}}
), lists AS (
    SELECT friendship, uid, 'json' AS layout, unnest(range(next_page, last_page + 1)) AS page
    FROM {{edge_list_progress}} WHERE NOT done
    UNION SELECT friendship, uid, layout, page FROM edge_pages WHERE layout = 'json'
    EXCEPT SELECT friendship, uid, layout, page FROM {{read_edge_pages}} WHERE good
), feeds AS (
    SELECT uid, start_date, end_date, coalesce(page, 1) AS page, coalesce(chunk, 0) AS chunk
    FROM {{pending_feeds}} FULL JOIN {{next_feed_chunks}} USING (uid, start_date, end_date)
    WHERE ended IS NOT TRUE
    UNION SELECT uid, start_date, end_date, page, chunk FROM feed_pages
    EXCEPT SELECT uid, start_date, end_date, page, chunk FROM feed_pages WHERE ends_with(body, '</script>')
), bodies AS (
    SELECT DISTINCT mid FROM {{bodiless_items}}
), threads AS (
    SELECT depth, parent_id, -1 AS page_cursor FROM {{pending_threads}} WHERE answers IS DISTINCT FROM 0
    UNION SELECT depth, parent_id, max_id FROM {{read_comment_pages}} WHERE good AND max_id <> 0
    UNION SELECT depth, parent_id, page_cursor FROM comment_pages
    EXCEPT SELECT depth, parent_id, page_cursor FROM {{read_comment_pages}} WHERE good
)
SELECT 'board_pages' AS source_table, to_json(boards)::VARCHAR AS request FROM boards
UNION ALL SELECT 'profile_pages', to_json(profiles)::VARCHAR FROM profiles
UNION ALL SELECT 'edge_pages', to_json(lists)::VARCHAR FROM lists
UNION ALL SELECT 'feed_pages', to_json(feeds)::VARCHAR FROM feeds
UNION ALL SELECT 'long_texts', to_json(bodies)::VARCHAR FROM bodies
UNION ALL SELECT 'comment_pages', to_json(threads)::VARCHAR FROM threads
