SELECT author_uid, count(*) AS comments, count(DISTINCT uid) AS commenters,
       count(follower) AS fan_comments, count(DISTINCT follower) AS fan_commenters,
       count(follower) / count(*) AS fan_share
FROM {{comments_on_posts}} LEFT JOIN {{follow_graph}} ON follower = uid AND followed = author_uid
WHERE uid <> author_uid
GROUP BY ALL
