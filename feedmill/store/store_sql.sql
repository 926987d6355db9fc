(WITH described AS {{current_ranks}}
SELECT 'my_leaderboard' AS table_name, * FROM {{column_profiles}})
UNION ALL
(WITH described AS {{profile_ingest}}
SELECT 'my_profiles' AS table_name, * FROM {{column_profiles}})
UNION ALL
(WITH described AS {{current_edges}}
SELECT 'my_edges' AS table_name, * FROM {{column_profiles}})
UNION ALL
(WITH described AS {{current_posts}}
SELECT 'my_posts' AS table_name, * FROM {{column_profiles}})
UNION ALL
(WITH described AS (SELECT * EXCLUDE (depth) RENAME (parent_id AS mid) FROM {{current_comments}} WHERE depth = 1)
SELECT 'my_comments_l1' AS table_name, * FROM {{column_profiles}})
UNION ALL
(WITH described AS (
    SELECT * EXCLUDE (depth) RENAME (parent_id AS first_comment_id) FROM {{current_comments}} WHERE depth = 2
)
SELECT 'my_comments_l2' AS table_name, * FROM {{column_profiles}})
UNION ALL
(WITH described AS (
    SELECT DISTINCT * REPLACE (if(info_type = 'second', 'second_comment', info_type) AS info_type)
    FROM completion_log
)
SELECT 'my_completion_log' AS table_name, * FROM {{column_profiles}})
