SELECT board_date, period_type, field_id, stored_rows, authors, authors >= 100 AS complete,
       nullif(array_to_string(
           list_filter(range(1, 101), lambda place: NOT list_contains(held, place)), ','
       ), '') AS missing_ranks
FROM (
    SELECT board_date, period_type, field_id, count(*) AS stored_rows, count(DISTINCT uid) AS authors
    FROM stored_ranks GROUP BY ALL
)
JOIN (
    SELECT board_date, period_type, field_id, list(curr_rank) AS held FROM {{current_ranks}} GROUP BY ALL
) USING (board_date, period_type, field_id)
