SELECT * FROM {{current_posts}} WHERE created_at >= '2022-04-29' AND created_at < '2022-05-02'
