SELECT friendship, uid, coalesce(ids, 0) AS stored_ids, available,
       least(coalesce(available, 2000), 2000) AS quota, stored_ids >= quota AS done,
       if(done, NULL, stored_ids // 20 + 1) AS next_page, if(done, NULL, (quota + 19) // 20) AS last_page
FROM (SELECT friendship, uid, count(DISTINCT id) AS ids FROM stored_edges GROUP BY ALL)
FULL JOIN (
    SELECT friendship, uid, first(
        try_cast(doc ->> 'total_number' AS BIGINT) ORDER BY fetched_at, capture_id
    ) FILTER (good) AS available
    FROM {{read_edge_pages}} GROUP BY ALL
) USING (friendship, uid)
