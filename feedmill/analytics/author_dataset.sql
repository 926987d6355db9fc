WITH standings AS (
    SELECT uid, count(*) AS boards, min(curr_rank) AS best_rank,
           first(field_name ORDER BY curr_rank, field_id, field_name) AS field_name
    FROM {{current_ranks}} GROUP BY uid
), posts AS {{current_posts}}, edges AS {{current_edges}}, comments AS {{current_comments}},
first_level AS (
    SELECT p.uid AS author, c.uid, comment_id, depth
    FROM comments c JOIN posts p ON p.mid = c.parent_id AND depth = 1
), discussion AS (
    SELECT author, uid, depth FROM first_level
    UNION ALL
    SELECT author, r.uid, r.depth
    FROM comments r JOIN first_level c ON c.comment_id = r.parent_id AND r.depth = 2
)
SELECT *, if(posts > 0 AND fans_num > 0, engagement / posts / fans_num, NULL) AS engagement_rate
FROM (
    SELECT s.*, authentication_grade, fans_num,
        (SELECT count(*) FROM edges WHERE uid = s.uid AND friendship = 'fans') AS fans_listed,
        (SELECT count(*) FROM edges WHERE uid = s.uid AND friendship = 'followers') AS follows_listed,
        (SELECT count(*) FROM posts WHERE uid = s.uid) AS posts,
        (SELECT coalesce(sum(
            greatest(forward_count, 0) + greatest(comment_count, 0) + greatest(like_count, 0)), 0)
         FROM posts WHERE uid = s.uid)::BIGINT AS engagement,
        (SELECT count(*) FROM discussion WHERE author = s.uid AND depth = 1) AS comments,
        (SELECT count(*) FROM discussion WHERE author = s.uid AND depth = 2) AS replies,
        (SELECT count(*) FROM discussion WHERE author = s.uid AND uid = author) AS own_comments,
        (SELECT count(DISTINCT uid) FROM discussion WHERE author = s.uid AND uid <> author) AS commenters
    FROM standings s LEFT JOIN {{profile_ingest}} USING (uid)
)
