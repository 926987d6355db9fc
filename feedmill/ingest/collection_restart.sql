WITH authors AS {{author_list_read}}
SELECT stage, record_id, parent_id, uid FROM {{collected_rows}}
