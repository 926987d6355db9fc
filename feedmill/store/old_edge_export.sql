WITH pages AS (
    SELECT *, regexp_extract_all(
        body, 'action-type=\\"itemClick\\" action-data=\\"uid=([0-9]+&fnick=[^&]*)&', 1
    ) AS entries
    FROM edge_pages WHERE layout = 'html' AND friendship IN ('fans', 'followers')
), entries AS (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM pages
)
SELECT friendship, uid, try_cast(split_part(entry, '&', 1) AS BIGINT) AS id,
       split_part(entry, '&fnick=', 2) AS nick
FROM entries
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY friendship, uid, id ORDER BY fetched_at, capture_id, place) = 1
