WITH RECURSIVE adoptions AS (
    SELECT topic, uid, min(created_at) AS adopted_at
    FROM (SELECT uid, created_at, unnest({{post_topics}}) AS topic FROM {{current_posts}})
    GROUP BY ALL
), sourced AS (
    SELECT a.topic, a.uid, a.adopted_at, count(b.uid) AS exposures,
           first(b.uid ORDER BY b.adopted_at DESC NULLS LAST, b.uid) AS source_uid
    FROM adoptions a
    LEFT JOIN {{follow_graph}} ON follower = a.uid
    LEFT JOIN adoptions b ON b.uid = followed AND b.topic = a.topic AND b.adopted_at < a.adopted_at
    GROUP BY ALL
), traced AS (
    SELECT *, uid AS origin_uid, 0 AS generation FROM sourced WHERE source_uid IS NULL
    UNION ALL
    SELECT s.*, origin_uid, generation + 1
    FROM sourced s JOIN traced t ON t.topic = s.topic AND t.uid = s.source_uid
)
SELECT *, count(*) OVER (PARTITION BY topic, origin_uid) AS cascade_size FROM traced
