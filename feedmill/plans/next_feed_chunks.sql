-- Each captured feed's first request without a good capture, and whether it ended before that.
WITH feeds AS (
    SELECT uid, start_date, end_date, unnest(range(count(*) + 1)) AS step
    FROM feed_pages GROUP BY uid, start_date, end_date
), missing AS (
    SELECT uid, start_date, end_date, (step // 3 + 1)::INT AS page, (step % 3)::INT AS chunk FROM feeds
    EXCEPT SELECT uid, start_date, end_date, page, chunk FROM feed_pages WHERE ends_with(body, '</script>')
)
SELECT uid, start_date, end_date, page, chunk,
       coalesce(stop_page < page OR stop_page = page AND stop_chunk < chunk, false) AS ended
FROM missing LEFT JOIN {{feed_repeats}} USING (uid, start_date, end_date)
QUALIFY row_number() OVER (PARTITION BY uid, start_date, end_date ORDER BY page, chunk) = 1
