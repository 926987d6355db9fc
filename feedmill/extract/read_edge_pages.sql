-- Each JSON capture of a list with its users.
SELECT *, coalesce(json_type(doc, '$.users') = 'ARRAY', false) AS good,
       json_extract(doc, '$.users[*]') AS users
FROM (SELECT *, {{json_document}} AS doc FROM edge_pages WHERE layout = 'json')
