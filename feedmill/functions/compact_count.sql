-- The number that the text t stands for, or null.
CASE
    WHEN regexp_full_match(t, '-?[0-9]+') THEN try_cast(t AS BIGINT)
    WHEN regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?[千万亿]?') THEN try_cast(trunc(
        try_cast(regexp_extract(t, '[-0-9.]+') AS DOUBLE)
        * CASE right(t, 1) WHEN '千' THEN 1e3 WHEN '万' THEN 1e4 WHEN '亿' THEN 1e8 ELSE 1e0 END
    ) AS BIGINT)
END
