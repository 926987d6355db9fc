-- Each row that a run adds for the including statement's authors, and whom it counts for.
WITH due AS (
    SELECT unnest(['post', 'first_comment', 'second_comment']) AS stage, uid FROM authors
    EXCEPT SELECT stage, uid FROM {{finished_work}}
), new_posts AS (
    SELECT mid, uid FROM {{unstored_items}} JOIN due USING (uid)
    WHERE stage = 'post' AND start_date = '2022-04-29' AND end_date = '2022-05-01'
    QUALIFY row_number() OVER (PARTITION BY mid ORDER BY fetched_at, capture_id, item_no) = 1
), posts AS (
    SELECT stage, mid, uid AS author_uid
    FROM (SELECT mid, uid FROM {{posts_in_range}} UNION ALL SELECT * FROM new_posts) JOIN due USING (uid)
), offered AS {{unstored_comments}}, new_comments AS (
    SELECT stage, comment_id, parent_id, uid, author_uid FROM offered JOIN posts ON mid = parent_id
    WHERE depth = 1 AND stage = 'first_comment'
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival) = 1
), parents AS (
    SELECT comment_id AS parent_id, parent_id AS mid FROM {{current_comments}} WHERE depth = 1
    UNION ALL SELECT comment_id, parent_id FROM new_comments
)
SELECT 'post' AS stage, mid AS record_id, NULL::VARCHAR AS parent_id, uid, uid AS author_uid FROM new_posts
UNION ALL SELECT * FROM new_comments
UNION ALL
SELECT stage, comment_id, parent_id, uid, author_uid
FROM offered JOIN parents USING (parent_id) JOIN posts USING (mid)
WHERE depth = 2 AND stage = 'second_comment' AND comment_id NOT IN (SELECT comment_id FROM new_comments)
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY arrival) = 1
