SELECT 'leaderboard' AS target, count(*) AS row_count, count(DISTINCT uid) AS accounts
FROM {{current_ranks}}
UNION ALL SELECT 'profiles', 0, 0
UNION ALL SELECT 'edges', count(*), count(DISTINCT uid) FROM {{current_edges}}
UNION ALL SELECT 'posts', count(*), count(DISTINCT uid) FROM {{current_posts}}
UNION ALL SELECT 'comments_l1', count(*), count(DISTINCT uid) FROM {{current_comments}} WHERE depth = 1
UNION ALL SELECT 'comments_l2', count(*), count(DISTINCT uid) FROM {{current_comments}} WHERE depth = 2
UNION ALL SELECT 'completion_log', count(*), count(DISTINCT uid) FROM {{logged_work}}
