-- Each good profile capture with the fields that both layouts have.
SELECT *,
       regexp_extract_all(main_page, 'class=\\"W_icon icon_pf_(.*?)\\"', 1)[1] AS badge,
       regexp_extract_all(info_page, '<div class=\\"pf_intro\\" title=\\"(.*?)\\">', 1)[1]
           AS authentication,
       try_cast('0' || regexp_extract_all(info_page, '成长值：<span.*?>([0-9]*)', 1)[1] AS BIGINT)
           AS growth_value,
       try_cast('0' || regexp_extract_all(info_page, 'W_icon icon_member([0-9]*)', 1)[1] AS BIGINT)
           AS vip_rank,
       if(badge = 'approve_co', main_page, info_page) AS count_page,
       list_transform(
           list_transform(['关注', '粉丝', '帖子'], lambda label: regexp_extract_all(
               count_page, '>([^<>]*)<\\/strong><span class=\\"S_txt2\\">' || label, 1
           )[1]),
           lambda t: {{compact_count}}
       ) AS counts
FROM profile_pages
WHERE main_page IS NOT NULL AND info_page IS NOT NULL
