SELECT path, record_no, f[1] AS mid, split_part(f[3], '.', 1) AS comment_id,
       try_strptime(f[4], '%Y-%m-%d %H:%M:%S') AS created_at, coalesce(n[5], -1) AS floor_number,
       f[6] AS content, f[7] AS source, f[8] AS comment_badge, coalesce(n[9], -1) AS reply_count,
       coalesce(n[10], -1) AS like_count, n[11] AS uid, f[12] AS screen_name, f[13] AS home_url,
       f[14] AS gender, coalesce(n[15], -1) AS post_count,
       CASE f[16] WHEN 'True' THEN true WHEN 'False' THEN false END AS verified,
       coalesce(n[17], -1) AS verified_type, coalesce(n[18], -1) AS verified_type_ext,
       f[19] AS verified_reason, f[20] AS description, coalesce(n[21], -1) AS mbtype,
       coalesce(n[22], -1) AS urank, coalesce(n[23], -1) AS mbrank,
       coalesce(n[24], -1) AS followers_count, coalesce(n[25], -1) AS fans_count, crawl_date
FROM {{split_records}}
WHERE kind = 'first_comment' AND record_no > 0 AND crawl_date IS NOT NULL
  AND strftime(created_at, '%Y-%m-%d %H:%M:%S') = f[4] AND uid IS NOT NULL
