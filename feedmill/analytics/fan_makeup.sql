WITH listed AS (
    SELECT *, split_part(location, ' ', 1) AS region FROM {{current_edges}} WHERE friendship = 'fans'
), regions AS (
    SELECT uid, region AS top_region, count(*) AS residents FROM listed WHERE region <> ''
    GROUP BY uid, region
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, region) = 1
)
SELECT uid, count(*) AS fans, count(*) FILTER (verified) AS verified_fans,
       count(*) FILTER (statuses_count BETWEEN 0 AND 9) AS quiet_fans,
       median(followers_count) FILTER (followers_count >= 0) AS median_fans_of_fans,
       top_region, residents / count(*) AS top_region_share
FROM listed LEFT JOIN regions USING (uid)
GROUP BY uid, top_region, residents
