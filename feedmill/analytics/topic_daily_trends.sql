WITH daily AS (
    SELECT created_at::DATE AS post_day, topic, count(*) AS posts, count(DISTINCT uid) AS authors
    FROM (SELECT *, unnest({{post_topics}}) AS topic FROM {{current_posts}})
    GROUP BY ALL
)
SELECT d.post_day, d.topic,
       row_number() OVER (
           PARTITION BY d.post_day ORDER BY d.posts DESC, d.authors DESC, d.topic
       )::INTEGER AS place,
       d.posts, d.authors, coalesce(b.posts, 0) AS posts_day_before
FROM daily d LEFT JOIN daily b ON b.topic = d.topic AND b.post_day + 1 = d.post_day
QUALIFY place <= 10
