WITH RECURSIVE pages AS (
    SELECT depth, parent_id, page_cursor, max_id, len(comments) AS listed
    FROM {{read_comment_pages}} WHERE good
    QUALIFY row_number() OVER (
        PARTITION BY depth, parent_id, page_cursor ORDER BY fetched_at DESC, capture_id DESC
    ) = 1
), walk AS (
    SELECT depth, parent_id, [page_cursor] AS path, max_id, listed FROM pages WHERE page_cursor = -1
    UNION ALL
    SELECT w.depth, w.parent_id, list_append(w.path, p.page_cursor), p.max_id, w.listed + p.listed
    FROM walk w
    JOIN pages p ON p.depth = w.depth AND p.parent_id = w.parent_id AND p.page_cursor = w.max_id
    WHERE w.max_id <> 0 AND NOT list_contains(w.path, w.max_id)
), ends AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY depth, parent_id ORDER BY len(path) DESC) = 1
)
SELECT depth, parent_id,
       CASE WHEN max_id = 0 THEN 'complete' WHEN list_contains(path, max_id) THEN 'loop'
            ELSE 'broken' END AS outcome,
       coalesce(len(path), 0) AS pages, coalesce(listed, 0) AS comments,
       if(outcome = 'broken', coalesce(max_id, path[-1], -1), NULL) AS resume_cursor,
       coalesce(cursors, 0) - coalesce(len(path), 0) AS unreached_pages
FROM (SELECT DISTINCT depth, parent_id FROM comment_pages)
LEFT JOIN ends USING (depth, parent_id)
LEFT JOIN (SELECT depth, parent_id, count(*) AS cursors FROM pages GROUP BY ALL) USING (depth, parent_id)
