WITH chosen AS (
    SELECT * EXCLUDE (body) FROM feed_pages WHERE ends_with(body, '</script>')
    QUALIFY row_number() OVER (
        PARTITION BY uid, start_date, end_date, page, chunk ORDER BY fetched_at, capture_id
    ) = 1
), contents AS (
    SELECT capture_id, list(mid ORDER BY item_no) FILTER (NOT pinned AND mid IS NOT NULL) AS mids,
           count(*) AS items
    FROM {{feed_items}} GROUP BY ALL
), judged AS (
    SELECT *, CASE
        WHEN items IS NULL THEN 'empty'
        WHEN mids[1] = lag(mids[1]) OVER (PARTITION BY uid, start_date, end_date, page ORDER BY chunk)
            THEN 'repeat'
    END AS ending
    FROM chosen LEFT JOIN contents USING (capture_id)
), walked AS (
    SELECT *, count(ending) OVER (PARTITION BY uid, start_date, end_date ORDER BY page, chunk) AS stops
    FROM judged
)
SELECT uid, start_date, end_date, count(*) AS chunks,
       coalesce(max(ending) FILTER (stops = 1), 'open') AS outcome,
       max(page) FILTER (stops = 1 AND ending IS NOT NULL) AS stop_page,
       max(chunk) FILTER (stops = 1 AND ending IS NOT NULL) AS stop_chunk,
       coalesce(len(list_distinct(flatten(list(mids) FILTER (stops = 0)))), 0) AS posts
FROM walked
GROUP BY ALL
