WITH counted AS (
    SELECT *, list_transform(
        [
            c ->> 'total_number', coalesce(c ->> 'like_count', ''),
            coalesce(c ->> '$.user.follow_count', ''), coalesce(c ->> '$.user.followers_count', '')
        ],
        lambda t: if(t = '', 0, {{compact_count}})
    ) AS counts
    FROM {{listed_comments}}
)
SELECT capture_id, place::INTEGER AS position, depth, parent_id, c ->> 'id' AS comment_id,
       try_strptime(
           regexp_replace(c ->> 'created_at', '^\w{3} (\w{3} \d\d \d\d:\d\d:\d\d) [+-]\d{4} (\d{4})$', '\2|\1'),
           '%Y|%b %d %H:%M:%S'
       ) AS created_at,
       try_cast(c ->> 'floor_number' AS BIGINT) AS floor_number,
       list_transform([c ->> 'text'], lambda t: {{plain_text}})[1] AS content,
       c ->> 'source' AS source,
       c ->> '$.comment_badge[0].name' AS comment_badge,
       counts[1] AS reply_count,
       counts[2] AS like_count,
       try_cast(c ->> '$.user.id' AS BIGINT) AS uid,
       c ->> '$.user.screen_name' AS screen_name,
       c ->> '$.user.profile_url' AS home_url,
       c ->> '$.user.gender' AS gender,
       try_cast(c ->> '$.user.statuses_count' AS BIGINT) AS post_count,
       try_cast(c ->> '$.user.verified' AS BOOLEAN) AS verified,
       try_cast(c ->> '$.user.verified_type' AS BIGINT) AS verified_type,
       try_cast(c ->> '$.user.verified_type_ext' AS BIGINT) AS verified_type_ext,
       c ->> '$.user.verified_reason' AS verified_reason,
       c ->> '$.user.description' AS description,
       try_cast(c ->> '$.user.mbtype' AS BIGINT) AS mbtype,
       try_cast(c ->> '$.user.urank' AS BIGINT) AS urank,
       try_cast(c ->> '$.user.mbrank' AS BIGINT) AS mbrank,
       counts[3] AS followers_count,
       counts[4] AS fans_count,
       CASE WHEN comment_id IS NULL THEN 'missing_comment_id'
            WHEN created_at IS NULL THEN 'missing_created_at'
            WHEN floor_number IS NULL THEN 'missing_floor_number'
            WHEN uid IS NULL THEN 'missing_uid'
            WHEN screen_name IS NULL THEN 'missing_screen_name' END AS defect
FROM counted
