SELECT mid, row_number() OVER (ORDER BY engagement DESC, mid)::INTEGER AS place, uid, created_at,
       engagement, top_comment_id
FROM (
    SELECT *, greatest(forward_count, 0) + greatest(comment_count, 0) + greatest(like_count, 0) AS engagement
    FROM {{posts_in_range}}
)
LEFT JOIN (
    SELECT parent_id AS mid,
           first(comment_id ORDER BY greatest(like_count, 0) DESC, created_at, comment_id) AS top_comment_id
    FROM {{current_comments}} WHERE depth = 1 GROUP BY ALL
) USING (mid)
QUALIFY place <= 100
