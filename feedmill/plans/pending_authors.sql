SELECT unnest(['post', 'first_comment', 'second_comment']) AS stage, uid
FROM stored_ranks WHERE period_type = 'week' AND board_date = '20220418'
EXCEPT
SELECT stage, uid FROM {{finished_work}}
