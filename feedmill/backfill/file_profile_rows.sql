SELECT path, record_no, n[1] AS uid, f[2] AS authentication_grade, f[3] AS screen_name,
       f[4] AS location, f[5] AS sex, f[6] AS sexual_orientation, f[7] AS marriage, f[8] AS birthday,
       f[9] AS blood_type, f[10] AS blog, f[11] AS style_domain, f[12] AS intro,
       try_cast(regexp_extract(f[13], '^\d{4}-\d\d-\d\d$') AS DATE) AS regist_time,
       f[14] AS ip_region, f[15] AS authentication, f[16] AS company, f[17] AS university,
       f[18] AS tags, coalesce(n[19], -1) AS growth_value, coalesce(n[20], -1) AS vip_rank,
       coalesce(n[21], -1) AS follower_num, coalesce(n[22], -1) AS fans_num,
       coalesce(n[23], -1) AS post_num, crawl_date
FROM {{split_records}}
WHERE kind = 'users_info' AND record_no > 0 AND crawl_date IS NOT NULL AND uid <> -1
