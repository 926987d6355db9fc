SELECT uid, mentioned_name, mentioned_uid, count(DISTINCT comment_id) AS comments, max(created_at) AS last_at
FROM (
    SELECT *, unnest(regexp_extract_all(content, '@([^@ \t\r\n]+) ', 1)) AS mentioned_name
    FROM {{current_comments}}
)
LEFT JOIN (
    SELECT screen_name AS mentioned_name, min(uid) AS mentioned_uid
    FROM {{current_comments}} GROUP BY ALL HAVING count(DISTINCT uid) = 1
) USING (mentioned_name)
GROUP BY ALL
