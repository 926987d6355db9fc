SELECT friendship, uid, id,
       row_number() OVER (
           PARTITION BY friendship, uid ORDER BY page, fetched_at, capture_id, place
       )::INTEGER AS list_rank,
       page, name
FROM (
    SELECT * FROM {{listed_users}}
    QUALIFY row_number() OVER (
        PARTITION BY friendship, uid, id ORDER BY page, fetched_at, capture_id, place
    ) = 1
)
QUALIFY list_rank <= 20
