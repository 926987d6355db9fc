SELECT uid, page_id, domain, fetched_at
FROM (SELECT DISTINCT uid FROM profile_pages)
LEFT JOIN (
    SELECT uid, fetched_at,
           regexp_extract(main_page, '\$CONFIG\[''page_id''\]=''([0-9]+)''', 1) AS page_id,
           regexp_extract(main_page, '\$CONFIG\[''domain''\]=''([0-9]+)''', 1) AS domain
    FROM profile_pages
    WHERE page_id <> '' AND domain <> ''
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY fetched_at DESC, capture_id DESC) = 1
) USING (uid)
