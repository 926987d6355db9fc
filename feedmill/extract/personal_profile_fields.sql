WITH found AS (
    SELECT *,
           list_transform(
               ['昵称', '所在地', '性别', '性取向', '感情状况', '生日', '血型', '简介', '注册时间', '公司', '大学'],
               lambda label: regexp_extract_all(
                   info_page, label || '：<\\/span><span class=\\"pt_detail\\">(.*?)<\\/span>', 1
               )[1]
           ) AS details,
           list_transform(['博客', '个性域名'], lambda label: regexp_extract_all(
               info_page, label || '：<\\/span><a href=\\".*?\\">(.*?)<\\/a>', 1
           )[1]) AS links,
           regexp_extract_all(info_page, 'node-type=\\"tag\\".*?<\\/span>(.*?)<\\/a>', 1) AS tag_list
    FROM {{read_profile_pages}}
    WHERE badge IS DISTINCT FROM 'approve_co'
      AND regexp_matches(main_page, '\$CONFIG\[''page_id''\]=''[0-9]+''')
), cleaned AS (
    SELECT *, list_transform(
        details || links || [if(len(tag_list) > 0, array_to_string(tag_list, ','), NULL)],
        lambda t: replace(replace(t, ' ', ''), '\r\n', '')
    ) AS texts, list_transform(texts[10:11], lambda t: replace(
        regexp_extract_all(t, '<a.*?>(.*?)<\\/a>', 1)[1] || regexp_extract(t, '<\\/a>(.*)', 1),
        '<br\/>', ' '
    )) AS places
    FROM found
)
SELECT capture_id, uid,
       CASE WHEN badge = 'approve' THEN '黄V' WHEN badge = 'approve_gold' THEN '红V'
            WHEN badge IS NOT NULL THEN '其他' END AS authentication_grade,
       texts[1] AS screen_name, replace(details[2], '\r\n', '') AS location, texts[3] AS sex,
       texts[4] AS sexual_orientation, texts[5] AS marriage, texts[6] AS birthday,
       texts[7] AS blood_type, replace(texts[12], '\/', '/') AS blog,
       replace(texts[13], '\/', '/') AS style_domain, texts[8] AS intro,
       try_cast(regexp_extract(texts[9], '^\d{4}-\d\d-\d\d$') AS DATE) AS regist_time,
       regexp_extract_all(info_page, '<span class=\\"pt_detail ipRegion\\">(.*?)<span', 1)[1]
           AS ip_region,
       authentication, places[1] AS company, places[2] AS university, texts[14] AS tags,
       growth_value, vip_rank, counts[1] AS follower_num, counts[2] AS fans_num, counts[3] AS post_num
FROM cleaned
