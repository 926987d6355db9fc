WITH texts AS (
    SELECT kind, record_id, length(content) - 1 AS terms,
           translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wording
    FROM (
        SELECT 'post' AS kind, mid AS record_id, content FROM {{current_posts}}
        UNION ALL SELECT 'comment', comment_id, content FROM {{current_comments}}
    )
    WHERE length(content) > 1
), postings AS (
    SELECT kind, record_id, terms, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT *, unnest([substr(wording, i, 2) FOR i IN range(1, terms + 1)]) AS term FROM texts)
    GROUP BY kind, record_id, terms, term
), asked AS (
    SELECT DISTINCT phrase, unnest([substr(wording, i, 2) FOR i IN range(1, length(phrase))]) AS term
    FROM (
        SELECT *, translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS wording
        FROM (SELECT DISTINCT unnest({{post_topics}}) AS phrase FROM {{current_posts}})
    )
), scored AS (
    SELECT phrase, kind, record_id, sum(
        ln(1 + ((SELECT count(*) FROM texts) - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2 * f
        / (f + 1.2 * (0.25 + 0.75 * terms / (SELECT avg(terms) FROM texts)))
    ) AS score
    FROM asked JOIN postings USING (term)
    GROUP BY phrase, kind, record_id
)
SELECT phrase,
       row_number() OVER (PARTITION BY phrase ORDER BY round(score, 6) DESC, kind, record_id)::INT AS place,
       kind, record_id, score
FROM scored
QUALIFY place <= 10
