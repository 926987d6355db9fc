SELECT author_uid, count(*) AS comments, count(*) FILTER (delay < 3600) AS within_hour,
       min(delay) AS min_seconds,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_seconds,
       list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_seconds
FROM (SELECT *, (epoch_us(created_at) - epoch_us(posted_at)) // 1000000 AS delay FROM {{comments_on_posts}})
WHERE created_at >= posted_at AND uid <> author_uid
GROUP BY author_uid
