SELECT path, record_no, f[1] AS mid, n[2] AS uid, f[3] AS screen_name,
       try_strptime(
           regexp_extract(f[4], '^\d{4}-\d\d-\d\d \d\d:\d\d(:\d\d)?$'),
           ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']
       ) AS created_at,
       nullif(f[5], '') AS app_source, nullif(f[6], '') AS pictures, nullif(f[7], '') AS content,
       nullif(f[9], '') AS content_topics, nullif(f[10], '') AS urls,
       coalesce(n[11], -1) AS forward_count, coalesce(n[12], -1) AS comment_count,
       coalesce(n[13], -1) AS like_count, crawl_date
FROM {{split_records}}
WHERE kind = 'posts' AND record_no > 0 AND crawl_date IS NOT NULL
  AND mid <> '' AND screen_name <> '' AND uid IS NOT NULL AND created_at IS NOT NULL
