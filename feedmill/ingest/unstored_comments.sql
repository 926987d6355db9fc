-- Each valid appearance of a comment that is not stored yet.
SELECT c.* EXCLUDE (capture_id, position, defect), (fetched_at, capture_id, c.position) AS arrival
FROM {{captured_comments}} c
JOIN comment_pages USING (capture_id)
WHERE defect IS NULL AND comment_id NOT IN (SELECT comment_id FROM stored_comments)
