SELECT translate(
           regexp_replace(content, '[ \t\r\n]', '', 'g'),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ) AS wording,
       count(*) AS comments, count(DISTINCT uid) AS accounts, count(DISTINCT parent_id) AS posts,
       min(created_at) AS first_at, max(created_at) AS last_at
FROM {{current_comments}}
WHERE depth = 1 AND length(wording) >= 10
GROUP BY ALL
HAVING accounts >= 3 AND posts >= 2
