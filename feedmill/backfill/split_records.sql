-- Each record with its fields f, padded with blanks, and with n, the same fields read as counts.
SELECT *, list_transform(f, lambda t: {{compact_count}}) AS n
FROM (
    SELECT path, record_no, kind, crawl_date, list_resize(list_transform(
        if(
            kind IN ('users_info', ''),
            regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
            regexp_extract_all(chr(9) || record, '\t("(?:[^"]|"")*"|[^\t]*)', 1)
        ),
        lambda t: if(starts_with(t, '"'), replace(t[2:-2], '""', '"'), t)
    ), 71, '') AS f
    FROM (
        SELECT path, record_no, if(record_no = 0, ltrim(record, chr(65279)), record) AS record,
               regexp_extract(path, '([^/]*)-\d{8}\.csv$', 1) AS kind,
               try_strptime(regexp_extract(path, '-(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS crawl_date
        FROM export_records
    )
)
