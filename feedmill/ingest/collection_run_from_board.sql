WITH new_ranks AS (
    SELECT * FROM {{board_ingest}} WHERE period_type = 'week' AND board_date = '20220418'
), authors AS (
    SELECT uid FROM stored_ranks WHERE period_type = 'week' AND board_date = '20220418'
    UNION SELECT uid FROM new_ranks
), added AS (
    SELECT 'leaderboard' AS grown FROM new_ranks
    UNION ALL SELECT 'profiles' FROM {{profile_ingest}} SEMI JOIN authors USING (uid)
    UNION ALL SELECT 'edges' FROM {{edge_ingest}} SEMI JOIN authors USING (uid)
    UNION ALL
    SELECT CASE stage WHEN 'post' THEN 'posts' WHEN 'first_comment' THEN 'comments_l1'
                      ELSE 'comments_l2' END
    FROM {{collected_rows}}
)
SELECT target, row_count AS keys_before, count(grown) AS rows_added,
       row_count + count(grown) AS keys_after
FROM {{store_setup}} LEFT JOIN added ON grown = target
WHERE target <> 'completion_log'
GROUP BY target, row_count
