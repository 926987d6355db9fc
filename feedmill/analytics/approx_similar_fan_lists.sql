WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY uid) AS size
    FROM (SELECT DISTINCT uid, id FROM stored_edges WHERE friendship = 'fans')
    QUALIFY size >= 5
)
SELECT a.uid AS uid_a, b.uid AS uid_b, a.size AS fans_a, b.size AS fans_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM fans a JOIN fans b ON a.id = b.id AND a.uid < b.uid
GROUP BY a.uid, b.uid, a.size, b.size
HAVING similarity >= 0.5
