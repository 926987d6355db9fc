WITH changes AS (
    SELECT capture_id, uid, screen_name, location, fans_num, fetched_at
    FROM ({{personal_profile_fields}} UNION ALL BY NAME {{organisation_profile_fields}})
    JOIN profile_pages USING (capture_id, uid)
    WHERE screen_name <> ''
    WINDOW arrival AS (PARTITION BY uid ORDER BY fetched_at, capture_id)
    QUALIFY screen_name IS DISTINCT FROM lag(screen_name) OVER arrival
         OR location IS DISTINCT FROM lag(location) OVER arrival
         OR fans_num IS DISTINCT FROM lag(fans_num) OVER arrival
)
SELECT uid, (row_number() OVER arrival)::INTEGER AS version, screen_name, location, fans_num,
       fetched_at AS valid_from, lead(fetched_at) OVER arrival AS valid_to
FROM changes
WINDOW arrival AS (PARTITION BY uid ORDER BY fetched_at, capture_id)
