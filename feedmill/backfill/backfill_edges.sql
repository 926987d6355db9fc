SELECT * EXCLUDE (path, record_no) FROM {{file_edge_rows}}
