WITH loaded_rows AS (
    SELECT path FROM {{file_profile_rows}}
    UNION ALL SELECT path FROM {{file_post_rows}}
    UNION ALL SELECT path FROM {{file_comment_rows}}
    UNION ALL
    SELECT path FROM {{split_records}} WHERE kind IN ('fans', 'followers') AND record_no > 0 AND n[1] <> -1
), offered AS (
    SELECT path, crawl_date, count(*) FILTER (record_no > 0) AS data_records,
           CASE kind WHEN 'users_info' THEN 'profiles' WHEN 'fans' THEN 'edges'
                     WHEN 'followers' THEN 'edges' WHEN 'posts' THEN 'posts'
                     WHEN 'first_comment' THEN 'comments_l1' END AS target
    FROM {{split_records}} GROUP BY ALL
)
SELECT path, target, crawl_date, data_records, coalesce(kept, 0) AS loaded, data_records - loaded AS dropped
FROM offered LEFT JOIN (SELECT path, count(*) AS kept FROM loaded_rows GROUP BY ALL) USING (path)
WHERE target IS NOT NULL AND crawl_date IS NOT NULL
