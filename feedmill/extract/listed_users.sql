-- Each user with an id on a good JSON page.
SELECT * EXCLUDE (body, doc, users), try_cast(account ->> 'id' AS BIGINT) AS id,
       account ->> 'name' AS name
FROM (
    SELECT *, unnest(users) AS account, generate_subscripts(users, 1) AS place
    FROM {{read_edge_pages}} WHERE good
)
WHERE id IS NOT NULL
