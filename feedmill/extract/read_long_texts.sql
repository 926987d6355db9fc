SELECT *, coalesce(json_type(doc, '$.data.html') = 'VARCHAR', false) AS good
FROM (SELECT *, {{json_document}} AS doc FROM long_texts)
