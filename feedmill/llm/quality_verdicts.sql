-- Every rule is evaluated for every document.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start, unnest(list_transform(
        range(1, len(words) - 6), lambda i: array_to_string(words[i:i + 7], ' ')
    )) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS place
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed
       AND 100 * word_chars BETWEEN 250 * n_words AND 1200 * n_words
       AND 100 * n_symbols <= 10 * n_words
       AND 100 * len(list_filter(words, lambda w: regexp_matches(w, '\pL'))) >= 70 * n_words
       AND 100 * len(list_filter(
           words, lambda w: regexp_matches(w, '\p{Lu}{2}([^\p{Lu}\p{Ll}]|$)'))) <= 40 * n_words
       AND 100 * len(list_filter(
           list_zip(words, words[2:]), lambda pair: pair[1] = pair[2])) <= 25 * n_words
       AND 100 * n_dup_lines <= 30 * len(lines)
       AND 100 * len(list_filter(
           lines, lambda line: regexp_matches(line, '^[ \t]*[-*•‣◦▪] '))) <= 90 * len(lines)
       AND 100 * len(list_filter(
           lines, lambda line: regexp_matches(line, '(\.\.\.|…)[ \t\r]*$'))) <= 30 * len(lines)
       AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
