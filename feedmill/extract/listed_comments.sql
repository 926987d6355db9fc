-- Each comment on a good page, as the JSON value c.
SELECT capture_id, fetched_at, depth, parent_id, unnest(comments) AS c,
       generate_subscripts(comments, 1) AS place
FROM {{read_comment_pages}}
