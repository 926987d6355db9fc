SELECT date_trunc('hour', fetched_at) AS window_start, depth, count(*) AS captures,
       count(*) FILTER (NOT good) AS failed, sum(len(comments))::BIGINT AS comments,
       count(*) FILTER (NOT good) / count(*) AS failure_rate
FROM {{read_comment_pages}}
GROUP BY ALL
