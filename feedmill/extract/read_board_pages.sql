-- Each board capture with its entries as JSON texts.
SELECT *,
       if(page = 1, buttons, json_extract(doc, '$.data.rankData.*')::VARCHAR[]) AS entries,
       coalesce(if(
           page = 1,
           len(buttons) > 0,
           json_type(doc, '$.data.rankData') = 'OBJECT' OR (doc ->> '$.data.rankData') = '[]'
       ), false) AS good
FROM (
    SELECT *, {{json_document}} AS doc, list_transform(
        regexp_extract_all(
            body, '<button class="(?:[^"]* )?top-follow-btn(?: [^"]*)?" share-data="([^"]*)"', 1
        ),
        lambda t: {{decoded_entities}}
    ) AS buttons
    FROM board_pages
)
