WITH events AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY uid ORDER BY created_at) AS pause
    FROM (SELECT DISTINCT comment_id, uid, created_at FROM stored_comments)
), bursts AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY uid ORDER BY created_at) AS burst
    FROM events
)
SELECT uid, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS comments
FROM bursts
GROUP BY uid, burst
