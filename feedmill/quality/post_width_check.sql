WITH lengths AS (
    SELECT unnest(['content', 'content_topics', 'urls']) AS column_name,
           length(unnest([content, content_topics, urls])) AS width
    FROM {{post_bodies}}
)
SELECT column_name, declared_width, count(width) AS filled,
       count(*) FILTER (width > declared_width) AS too_long, max(width)::INTEGER AS max_length
FROM (VALUES ('content', 3000), ('content_topics', 1500), ('urls', 2000)) w (column_name, declared_width)
LEFT JOIN lengths USING (column_name)
GROUP BY column_name, declared_width
