WITH judged AS (
    SELECT *, c ->> 'id' AS id, EXISTS (
        SELECT 1 FROM stored_comments s
        WHERE s.comment_id = (l.c ->> 'id') AND s.depth = l.depth AND s.parent_id = l.parent_id
    ) AS known
    FROM {{listed_comments}} l
)
SELECT capture_id, depth, parent_id, count(*) AS listed,
       arg_min(known, place) AND arg_max(known, place) AS skippable,
       count(DISTINCT id) FILTER (NOT known) AS unknown_ids,
       if(skippable, unknown_ids, 0) AS lost_if_skipped
FROM judged
GROUP BY capture_id, depth, parent_id
