SELECT uid, count(*) AS comments, (sum(count(*)) OVER ())::BIGINT AS total_comments
FROM {{current_comments}}
GROUP BY uid
QUALIFY comments * 500 >= total_comments
