WITH broken AS (
    SELECT if(t.depth = 1, 'first_comment', 'second_comment') AS stage, p.uid, p.created_at::DATE AS day
    FROM {{comment_cursor_chains}} t
    LEFT JOIN {{current_comments}} c ON c.comment_id = t.parent_id AND c.depth = 1
    JOIN {{current_posts}} p ON p.mid = if(t.depth = 1, t.parent_id, c.parent_id)
    WHERE outcome = 'broken' AND t.depth IN (1, 2)
), judged AS (
    SELECT e.*, count(b.day) + count(f.page) AS unfinished
    FROM {{logged_work}} e
    LEFT JOIN broken b ON b.uid = e.uid AND b.stage = e.stage AND day BETWEEN e.start_date AND e.end_date
    LEFT JOIN (SELECT *, 'post' AS stage FROM {{next_feed_chunks}} WHERE NOT ended) f
        ON (f.uid, f.stage, f.start_date, f.end_date) = (e.uid, e.stage, e.start_date, e.end_date)
    GROUP BY ALL
)
SELECT *, bool_or(unfinished > 0) OVER (
    PARTITION BY uid, start_date, end_date
    ORDER BY list_position(['post', 'first_comment', 'second_comment'], stage) NULLS FIRST
) AS reopened
FROM judged
