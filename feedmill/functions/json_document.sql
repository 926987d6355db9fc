-- body if it is one complete JSON object, else null.
CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END
