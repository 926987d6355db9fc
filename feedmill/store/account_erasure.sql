WITH accounts AS (
    SELECT id FROM stored_edges WHERE is_teenager = 1
), records AS (
    SELECT source_table, record_key, count(*) AS rows_removed,
           bool_or(uid IN (FROM accounts) OR listed IN (FROM accounts)) AS named
    FROM (
        SELECT 'stored_ranks' AS source_table,
               concat_ws('/', board_date, period_type, field_id, uid) AS record_key, uid, uid AS listed
        FROM stored_ranks
        UNION ALL SELECT 'stored_edges', concat_ws('/', friendship, uid, id), uid, id FROM stored_edges
        UNION ALL SELECT 'stored_posts', mid, uid, uid FROM stored_posts
        UNION ALL SELECT 'stored_comments', comment_id, uid, uid FROM stored_comments
        UNION ALL SELECT 'completion_log', uid::VARCHAR, uid, uid FROM completion_log
    ) GROUP BY ALL
), first_level AS (
    SELECT comment_id FROM {{current_comments}} WHERE depth = 1 AND (
        parent_id IN (SELECT record_key FROM records WHERE named AND source_table = 'stored_posts')
        OR comment_id IN (SELECT record_key FROM records WHERE named AND source_table = 'stored_comments'))
), orphans AS (
    FROM first_level
    UNION SELECT comment_id FROM {{current_comments}} WHERE depth = 2 AND parent_id IN (FROM first_level)
)
SELECT source_table, record_key, if(named, 'account', 'parent') AS reason, rows_removed
FROM records
WHERE named OR source_table = 'stored_comments' AND record_key IN (FROM orphans)
