SELECT capture_id, place::INTEGER AS position, page, friendship, uid,
       try_cast(a ->> 'id' AS BIGINT) AS id, a ->> 'idstr' AS idstr,
       try_cast(a ->> 'class' AS BIGINT) AS class, a ->> 'name' AS name,
       try_cast(a ->> 'province' AS BIGINT) AS province, try_cast(a ->> 'city' AS BIGINT) AS city,
       a ->> 'location' AS location, a ->> 'description' AS description, a ->> 'url' AS url,
       a ->> 'profile_image_url' AS profile_image_url,
       a ->> 'cover_image_phone' AS cover_image_phone, a ->> 'profile_url' AS profile_url,
       a ->> 'domain' AS domain, a ->> 'gender' AS gender,
       try_cast(a ->> 'followers_count' AS BIGINT) AS followers_count,
       a ->> 'followers_count_str' AS followers_count_str,
       try_cast(a ->> 'friends_count' AS BIGINT) AS friends_count,
       try_cast(a ->> 'pagefriends_count' AS BIGINT) AS pagefriends_count,
       try_cast(a ->> 'statuses_count' AS BIGINT) AS statuses_count,
       try_cast(a ->> 'video_status_count' AS BIGINT) AS video_status_count,
       try_cast(a ->> 'video_play_count' AS BIGINT) AS video_play_count,
       try_cast(a ->> 'favourites_count' AS BIGINT) AS favourites_count,
       a ->> 'created_at' AS created_at,
       try_cast(a ->> 'allow_all_act_msg' AS BOOLEAN) AS allow_all_act_msg,
       try_cast(a ->> 'geo_enabled' AS BOOLEAN) AS geo_enabled,
       try_cast(a ->> 'verified' AS BOOLEAN) AS verified,
       try_cast(a ->> 'verified_type' AS BIGINT) AS verified_type,
       try_cast(a ->> 'status_id' AS BIGINT) AS status_id, a ->> 'status_idstr' AS status_idstr,
       try_cast(a ->> 'ptype' AS BIGINT) AS ptype,
       try_cast(a ->> 'allow_all_comment' AS BOOLEAN) AS allow_all_comment,
       a ->> 'verified_reason' AS verified_reason, a ->> 'verified_trade' AS verified_trade,
       a ->> 'verified_reason_url' AS verified_reason_url,
       a ->> 'verified_source' AS verified_source,
       a ->> 'verified_source_url' AS verified_source_url,
       try_cast(a ->> 'bi_followers_count' AS BIGINT) AS bi_followers_count, a ->> 'lang' AS lang,
       try_cast(a ->> 'star' AS BIGINT) AS star, try_cast(a ->> 'mbtype' AS BIGINT) AS mbtype,
       try_cast(a ->> 'mbrank' AS BIGINT) AS mbrank, try_cast(a ->> 'svip' AS BIGINT) AS svip,
       try_cast(a ->> 'block_word' AS BIGINT) AS block_word,
       try_cast(a ->> 'block_app' AS BIGINT) AS block_app,
       try_cast(a ->> 'chaohua_ability' AS BIGINT) AS chaohua_ability,
       try_cast(a ->> 'brand_ability' AS BIGINT) AS brand_ability,
       try_cast(a ->> 'nft_ability' AS BIGINT) AS nft_ability,
       try_cast(a ->> 'credit_score' AS BIGINT) AS credit_score,
       try_cast(a ->> 'user_ability' AS BIGINT) AS user_ability,
       try_cast(a ->> 'urank' AS BIGINT) AS urank,
       try_cast(a ->> 'story_read_state' AS BIGINT) AS story_read_state,
       try_cast(a ->> 'vclub_member' AS BIGINT) AS vclub_member,
       try_cast(a ->> 'is_teenager' AS BIGINT) AS is_teenager,
       try_cast(a ->> 'is_guardian' AS BIGINT) AS is_guardian,
       try_cast(a ->> 'is_teenager_list' AS BIGINT) AS is_teenager_list,
       try_cast(a ->> 'pc_new' AS BIGINT) AS pc_new,
       try_cast(a ->> 'special_follow' AS BOOLEAN) AS special_follow,
       try_cast(a ->> 'planet_video' AS BIGINT) AS planet_video,
       try_cast(a ->> 'video_mark' AS BIGINT) AS video_mark,
       try_cast(a ->> 'live_status' AS BIGINT) AS live_status,
       try_cast(a ->> 'user_ability_extend' AS BIGINT) AS user_ability_extend,
       try_cast(a ->> 'brand_account' AS BIGINT) AS brand_account,
       try_cast(a ->> 'hongbaofei' AS BIGINT) AS hongbaofei,
       try_cast(a ->> '$.insecurity.sexual_content' AS BOOLEAN) AS sexual_content,
       try_cast(a ->> '$.status_total_counter.total_cnt' AS BIGINT) AS status_total_cnt,
       try_cast(a ->> '$.status_total_counter.repost_cnt' AS BIGINT) AS status_repost_cnt,
       try_cast(a ->> '$.status_total_counter.comment_cnt' AS BIGINT) AS status_comment_cnt,
       try_cast(a ->> '$.status_total_counter.like_cnt' AS BIGINT) AS status_like_cnt,
       try_cast(a ->> '$.status_total_counter.comment_like_cnt' AS BIGINT) AS status_comment_like_cnt
FROM (
    SELECT *, unnest(users) AS a, generate_subscripts(users, 1) AS place
    FROM {{read_edge_pages}} WHERE good
)
