-- The feed of each author whose posts are pending.
SELECT uid, DATE '2022-04-29' AS start_date, DATE '2022-05-01' AS end_date
FROM {{pending_authors}} WHERE stage = 'post'
