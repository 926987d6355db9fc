SELECT CASE grouping(field, day) WHEN 0 THEN 'field_day' WHEN 1 THEN 'field' ELSE 'total' END AS grain,
       coalesce(field, 'all') AS field_name, coalesce(day, 'all') AS post_day, count(*) AS posts,
       count(DISTINCT uid) AS authors, coalesce(sum(greatest(like_count, 0)), 0)::BIGINT AS likes
FROM (
    SELECT uid, like_count, field_name AS field, strftime(created_at, '%Y-%m-%d') AS day
    FROM {{current_posts}} JOIN {{author_fields}} USING (uid)
)
GROUP BY ROLLUP (field, day)
