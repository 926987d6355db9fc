SELECT * EXCLUDE (path, record_no) FROM {{file_profile_rows}}
