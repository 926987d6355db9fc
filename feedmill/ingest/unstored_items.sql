-- Each valid feed item whose post has a body and is not stored yet.
SELECT i.*, content, content_topics, urls, start_date, end_date, fetched_at
FROM {{feed_items}} i
JOIN feed_pages USING (capture_id)
JOIN {{post_bodies}} USING (mid)
WHERE NOT pinned AND screen_name IS NOT NULL AND created_at::DATE BETWEEN start_date AND end_date
  AND mid NOT IN (SELECT mid FROM stored_posts)
