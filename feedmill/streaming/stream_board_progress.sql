WITH counted AS (
    SELECT board_date, period_type, field_id, capture_id, fetched_at,
           count(DISTINCT uid) OVER (
               PARTITION BY board_date, period_type, field_id ORDER BY fetched_at, capture_id
           ) AS so_far
    FROM board_pages
    LEFT JOIN (SELECT capture_id, uid FROM {{captured_board_entries}} WHERE NOT newcomer) USING (capture_id)
)
SELECT board_date, period_type, field_id, count(DISTINCT capture_id) AS captures, max(so_far) AS authors,
       min(fetched_at) FILTER (so_far >= 100) AS completed_at
FROM counted
GROUP BY ALL
