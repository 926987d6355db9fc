SELECT * EXCLUDE (path, record_no) FROM {{file_post_rows}}
