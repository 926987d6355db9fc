WITH first_good AS (
    SELECT mid, doc ->> '$.data.html' AS html, replace(replace(html, ' ', ''), '\r\n', '') AS t
    FROM {{read_long_texts}} WHERE good
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY fetched_at, capture_id) = 1
), plain AS (
    SELECT mid, nullif({{plain_text}}, '') AS content, regexp_extract_all(content, '#.*?#') AS spans,
           regexp_extract_all(html, '<a\s(?:[^>]*?\s)?href="([^"]*)"', 1) AS links
    FROM first_good
)
SELECT mid, content, if(len(spans) > 0, array_to_string(spans, ','), NULL) AS content_topics,
       if(len(links) > 0, array_to_string(links, ','), NULL) AS urls
FROM plain
