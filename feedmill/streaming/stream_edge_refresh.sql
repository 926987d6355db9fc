SELECT friendship, uid, id, last(name ORDER BY fetched_at, capture_id, place) AS name,
       last(
           try_cast(account ->> 'followers_count' AS BIGINT) ORDER BY fetched_at, capture_id, place
       ) AS followers_count,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT capture_id) AS sightings, count(is_stored) = 0 AS is_new
FROM {{listed_users}}
LEFT JOIN (SELECT DISTINCT friendship, uid, id, true AS is_stored FROM stored_edges) USING (friendship, uid, id)
GROUP BY friendship, uid, id
