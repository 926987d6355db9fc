WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS posts
    FROM (SELECT mid, unnest({{post_topics}}) AS topic FROM {{current_posts}})
)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS posts_both, a.posts AS posts_a,
       b.posts AS posts_b, count(*) * (SELECT count(DISTINCT mid) FROM uses) / (a.posts * b.posts) AS lift
FROM uses a JOIN uses b ON a.mid = b.mid AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.posts, b.posts
HAVING count(*) >= 2
