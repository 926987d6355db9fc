SELECT * REPLACE (
    if(period_type = 'week' AND board_date = '20220418', '20220424', board_date) AS board_date
)
FROM stored_ranks
