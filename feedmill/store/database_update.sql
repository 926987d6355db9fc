SELECT 'leaderboard' AS target,
       concat_ws('/', if(moved, '20220424', board_date), period_type, field_id, uid) AS record_key,
       moved AS corrected, uid, screen_name, curr_rank, NULL::BIGINT AS forward_count,
       NULL::BIGINT AS comment_count, NULL::BIGINT AS like_count, crawled_at
FROM (SELECT *, period_type = 'week' AND board_date = '20220418' AS moved FROM {{current_ranks}})
UNION ALL
SELECT 'posts', mid, action = 'updated', p.uid, screen_name, NULL, merged.forward_count,
       merged.comment_count, merged.like_count, merged.crawled_at
FROM {{current_posts}} p JOIN {{post_counter_upsert}} merged USING (mid)
