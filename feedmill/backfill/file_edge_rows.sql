SELECT path, record_no,
       kind AS friendship, n[1] AS uid, counts[2] AS id, f[3] AS idstr, counts[4] AS class,
       f[5] AS name, counts[6] AS province, counts[7] AS city, f[8] AS location,
       f[9] AS description, f[10] AS url, f[11] AS profile_image_url, f[12] AS cover_image_phone,
       f[13] AS profile_url, f[14] AS domain, f[15] AS gender, counts[16] AS followers_count,
       f[17] AS followers_count_str, counts[18] AS friends_count, counts[19] AS pagefriends_count,
       counts[20] AS statuses_count, counts[21] AS video_status_count,
       counts[22] AS video_play_count, counts[23] AS favourites_count, f[24] AS created_at,
       flags[26] AS allow_all_act_msg, flags[27] AS geo_enabled, flags[28] AS verified,
       counts[29] AS verified_type, counts[30] AS status_id, f[31] AS status_idstr,
       counts[32] AS ptype, flags[33] AS allow_all_comment, f[34] AS verified_reason,
       f[35] AS verified_trade, f[36] AS verified_reason_url, f[37] AS verified_source,
       f[38] AS verified_source_url, counts[39] AS bi_followers_count, f[40] AS lang,
       counts[41] AS star, counts[42] AS mbtype, counts[43] AS mbrank, counts[44] AS svip,
       counts[45] AS block_word, counts[46] AS block_app, counts[47] AS chaohua_ability,
       counts[48] AS brand_ability, counts[49] AS nft_ability, counts[50] AS credit_score,
       counts[51] AS user_ability, counts[52] AS urank, counts[53] AS story_read_state,
       counts[54] AS vclub_member, counts[55] AS is_teenager, counts[56] AS is_guardian,
       counts[57] AS is_teenager_list, counts[58] AS pc_new, flags[59] AS special_follow,
       counts[60] AS planet_video, counts[61] AS video_mark, counts[62] AS live_status,
       counts[63] AS user_ability_extend, counts[64] AS brand_account, counts[65] AS hongbaofei,
       flags[66] AS sexual_content, counts[67] AS status_total_cnt,
       counts[68] AS status_repost_cnt, counts[69] AS status_comment_cnt,
       counts[70] AS status_like_cnt, counts[71] AS status_comment_like_cnt, crawl_date
FROM (
    SELECT *, list_transform(n, lambda number: coalesce(number, -1)) AS counts,
           list_transform(f, lambda t: CASE t WHEN 'True' THEN true WHEN 'False' THEN false END) AS flags
    FROM {{split_records}}
)
WHERE kind IN ('fans', 'followers') AND record_no > 0 AND crawl_date IS NOT NULL AND uid <> -1
