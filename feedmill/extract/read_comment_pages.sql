-- Each comment capture with its comments and its next cursor, if it is good.
WITH documents AS (
    SELECT *, {{json_document}} AS doc, if(depth = 1, doc -> 'data', doc::JSON) AS listing,
           coalesce(depth = 2 AND (doc ->> 'ok') = '0' AND (doc ->> 'msg') = '暂无数据', false) AS no_data,
           no_data OR coalesce(
               depth IN (1, 2) AND (doc ->> 'ok') = '1' AND json_type(listing, '$.data') = 'ARRAY', false
           ) AS good
    FROM comment_pages
)
SELECT * EXCLUDE (listing),
       if(good AND NOT no_data, json_extract(listing, '$.data[*]'), []) AS comments,
       if(no_data, 0, try_cast(listing ->> 'max_id' AS BIGINT)) AS max_id
FROM documents
