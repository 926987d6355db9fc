SELECT path, count(*) AS record_count, sum(len(string_split(record, chr(10))))::BIGINT AS line_count,
       sum(strlen(record) + 1)::BIGINT AS size_bytes,
       try_strptime(regexp_extract(path, '-(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS crawl_date
FROM export_records
GROUP BY path
