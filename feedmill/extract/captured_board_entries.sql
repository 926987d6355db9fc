SELECT capture_id, place::INTEGER AS position, board_date, period_type, field_id,
       try_cast(regexp_extract(entry ->> 'uid', '^[0-9]+$') AS BIGINT) AS uid,
       entry ->> 'screen_name' AS screen_name,
       try_cast(entry ->> 'score' AS DOUBLE) AS score,
       try_cast(entry ->> 'rank' AS BIGINT) AS curr_rank,
       try_cast(entry ->> 'last_rank' AS BIGINT) AS last_rank,
       entry ->> 'rank_up_down' AS rank_up_down,
       NOT list_contains(json_keys(entry), 'rank_up_down') AS newcomer
FROM (
    SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
    FROM {{read_board_pages}} WHERE good
)
