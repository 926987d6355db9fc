SELECT DISTINCT uid, if(info_type = 'second', 'second_comment', info_type) AS stage, start_date, end_date
FROM completion_log
