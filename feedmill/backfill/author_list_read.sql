WITH lists AS (SELECT * FROM {{split_records}} WHERE ends_with(path, '_top_100.csv'))
SELECT try_cast(regexp_extract(r.f[list_position(h.f, 'uid')], '^[0-9]{1,18}$') AS BIGINT) AS uid,
       count(*) AS listings
FROM lists r JOIN lists h USING (path)
WHERE h.record_no = 0 AND r.record_no > 0 AND uid IS NOT NULL
GROUP BY ALL
