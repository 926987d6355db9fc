WITH authors AS {{author_list_read}}
SELECT w.uid, w.stage, f.uid IS NOT NULL AS skipped, count(r.record_id) AS rows_added
FROM (SELECT uid, unnest(['post', 'first_comment', 'second_comment']) AS stage FROM authors) w
LEFT JOIN {{finished_work}} f ON f.uid = w.uid AND f.stage = w.stage
LEFT JOIN {{collected_rows}} r ON r.author_uid = w.uid AND r.stage = w.stage
GROUP BY ALL
