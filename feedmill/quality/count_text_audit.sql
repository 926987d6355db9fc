SELECT source_field, t AS raw_text, count(*) AS occurrences,
       if(t = '', 0, {{compact_count}}) AS count_value, coalesce({{compact_count}}, -1) AS legacy_value
FROM (
    SELECT unnest(['like_count', 'total_number', 'follow_count', 'followers_count']) AS source_field,
           unnest([
               c ->> 'like_count', c ->> 'total_number',
               c ->> '$.user.follow_count', c ->> '$.user.followers_count'
           ]) AS t
    FROM {{listed_comments}}
)
WHERE t IS NOT NULL
GROUP BY source_field, t
