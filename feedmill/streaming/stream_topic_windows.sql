SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, topic, count(DISTINCT mid) AS posts
FROM (
    SELECT mid, topic,
           time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM (SELECT *, unnest({{post_topics}}) AS topic FROM stored_posts)
)
GROUP BY ALL
HAVING posts >= 2
