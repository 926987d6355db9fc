-- The HTML t without its tags, led by its emoticons' labels.
coalesce(array_to_string(regexp_extract_all(t, 'alt="([^"]*)"', 1), ''), '')
|| regexp_replace(replace(regexp_replace(t, '<[^>]+>', '', 'g'), '☞', '<'), '<[^>]+>', '', 'g')
