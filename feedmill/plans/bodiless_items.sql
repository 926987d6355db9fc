-- Each valid feed item whose post is not stored and has no good body.
SELECT DISTINCT p.uid, start_date, end_date, mid
FROM {{feed_items}} JOIN feed_pages p USING (capture_id)
WHERE NOT pinned AND mid IS NOT NULL AND screen_name IS NOT NULL
  AND created_at::DATE BETWEEN start_date AND end_date
  AND mid NOT IN (SELECT mid FROM stored_posts UNION SELECT mid FROM {{post_bodies}})
