WITH audiences AS (
    SELECT author_uid AS uid, list(DISTINCT uid) AS audience
    FROM {{comments_on_posts}} WHERE uid <> author_uid GROUP BY author_uid
), ranked AS (
    SELECT field_id, uid, audience FROM {{current_ranks}} JOIN audiences USING (uid)
    WHERE period_type = 'week' AND board_date = '20220418'
)
SELECT DISTINCT a.uid AS uid_a, b.uid AS uid_b, len(a.audience) AS audience_a,
       len(b.audience) AS audience_b, len(list_intersect(a.audience, b.audience)) AS shared,
       shared / (audience_a + audience_b - shared) AS jaccard
FROM ranked a JOIN ranked b ON a.field_id = b.field_id AND a.uid < b.uid
WHERE shared >= 2
