-- Every window of every item is compared with every run of as many words.
WITH texts AS (
    SELECT doc_id, regexp_extract_all({{ascii_lower_case}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item,
           regexp_extract_all({{ascii_lower_case}}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS passage
    FROM items WHERE size > 0
), runs AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM items) ON size BETWEEN 1 AND len(words)
), hits AS (
    SELECT doc_id, item, unnest(range(start, start + size)) AS place
    FROM runs JOIN windows USING (passage)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
