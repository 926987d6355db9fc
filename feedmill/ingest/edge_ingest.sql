WITH unseen AS (
    SELECT a.* EXCLUDE (capture_id, position, page),
           (a.page, fetched_at, capture_id, a.position) AS list_order
    FROM {{captured_accounts}} a
    JOIN (SELECT capture_id, fetched_at FROM edge_pages) USING (capture_id)
    ANTI JOIN stored_edges USING (friendship, uid, id)
    WHERE id IS NOT NULL AND idstr IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY friendship, uid, id ORDER BY list_order) = 1
)
SELECT unseen.* EXCLUDE (list_order)
FROM unseen JOIN {{edge_list_progress}} USING (friendship, uid)
QUALIFY stored_ids + row_number() OVER (PARTITION BY friendship, uid ORDER BY list_order) <= quota
