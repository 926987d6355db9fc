SELECT mid, count(DISTINCT capture_id) AS sightings, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen,
       first(like_count ORDER BY fetched_at, capture_id, item_no) AS first_likes,
       last(like_count ORDER BY fetched_at, capture_id, item_no) AS last_likes,
       (last_likes - first_likes) / (nullif(epoch_us(last_seen) - epoch_us(first_seen), 0) / 3.6e9)
           AS likes_per_hour
FROM {{feed_items}} JOIN feed_pages USING (capture_id)
WHERE mid IS NOT NULL
GROUP BY mid
