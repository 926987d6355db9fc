SELECT p.* EXCLUDE (capture_id)
FROM ({{personal_profile_fields}} UNION ALL BY NAME {{organisation_profile_fields}}) p
JOIN profile_pages USING (capture_id)
WHERE screen_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.uid ORDER BY fetched_at, capture_id) = 1
