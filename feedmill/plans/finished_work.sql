SELECT stage, uid FROM {{logged_work}} WHERE start_date = '2022-04-29' AND end_date = '2022-05-01'
