SELECT capture_id, uid, '蓝V' AS authentication_grade,
       regexp_extract(info_page, '<h1 class=\\"username\\">(.*?)<\\/h1>', 1) AS screen_name,
       regexp_extract_all(info_page, '<p class=\\"p_txt\\">(.*?)<\\/p>', 1)[1] AS intro,
       regexp_replace(
           regexp_extract_all(info_page, '行业类别<\\/span>(.*?)<\\/span>', 1)[1], ' |\\r\\n|\\t', '', 'g'
       ) AS industry_category,
       authentication, growth_value, vip_rank,
       counts[1] AS follower_num, counts[2] AS fans_num, counts[3] AS post_num
FROM {{read_profile_pages}}
WHERE badge = 'approve_co'
