SELECT uid, date_trunc('week', created_at)::DATE AS week_start, count(*) AS posts,
       count(nullif(pictures, '')) AS with_pictures,
       coalesce(sum(forward_count) FILTER (forward_count >= 0), 0)::BIGINT AS forwards,
       coalesce(sum(comment_count) FILTER (comment_count >= 0), 0)::BIGINT AS comments,
       coalesce(sum(like_count) FILTER (like_count >= 0), 0)::BIGINT AS likes,
       median(like_count) FILTER (like_count >= 0) AS median_likes
FROM {{current_posts}}
GROUP BY ALL
