-- The threads of both worklists, with the number of answers that the site reported.
SELECT 'first_comment' AS stage, w.uid, 1 AS depth, mid AS parent_id, comment_count AS answers
FROM {{comment_worklist}} w JOIN {{current_posts}} USING (mid)
UNION ALL
SELECT 'second_comment', author_uid, 2, comment_id, reply_count
FROM {{reply_worklist}} JOIN {{current_comments}} USING (comment_id)
