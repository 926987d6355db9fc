SELECT 'store' AS origin, * FROM stored_posts
UNION ALL BY NAME
SELECT 'file' AS origin, * FROM {{backfill_posts}}
