SELECT * EXCLUDE (path, record_no) FROM {{file_comment_rows}}
