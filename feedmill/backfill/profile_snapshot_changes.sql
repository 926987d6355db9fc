WITH snapshots AS (
    SELECT uid, crawl_date, screen_name, if(fans_num >= 0, fans_num, NULL) AS fans
    FROM {{file_profile_rows}}
    QUALIFY row_number() OVER (PARTITION BY uid, crawl_date ORDER BY path DESC, record_no DESC) = 1
)
SELECT uid,
       CASE WHEN o.crawl_date IS NULL THEN 'added' WHEN n.crawl_date IS NULL THEN 'removed'
            ELSE 'both' END AS presence,
       o.fans AS old_fans, n.fans AS new_fans, n.fans - o.fans AS fans_change,
       o.screen_name <> n.screen_name AS renamed
FROM (SELECT * FROM snapshots QUALIFY crawl_date = min(crawl_date) OVER ()) o
FULL JOIN (SELECT * FROM snapshots QUALIFY crawl_date = max(crawl_date) OVER ()) n USING (uid)
