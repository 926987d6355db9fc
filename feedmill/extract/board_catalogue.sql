WITH pages AS (
    SELECT *, regexp_extract_all(
        body, '(?s)<div class="m-tag-box click-field" data-field-id="[0-9]+">.*?<b>.*?</b>'
    ) AS boxes
    FROM board_pages WHERE page = 1
), boxes AS (
    SELECT *, unnest(boxes) AS box, generate_subscripts(boxes, 1) AS place FROM pages
), named AS (
    SELECT board_date, period_type, regexp_extract(box, 'id="([0-9]+)"', 1)::BIGINT AS field_id,
           first(regexp_extract(box, '(?s)<b>(.*)</b>', 1) ORDER BY fetched_at, capture_id, place) AS t
    FROM boxes GROUP BY 1, 2, 3
), captured AS (
    SELECT board_date, period_type, field_id, count(DISTINCT page) AS pages
    FROM {{read_board_pages}} WHERE good GROUP BY ALL
)
SELECT board_date, period_type, field_id, {{decoded_entities}} AS field_name,
       coalesce(pages, 0) AS pages_captured
FROM named LEFT JOIN captured USING (board_date, period_type, field_id)
