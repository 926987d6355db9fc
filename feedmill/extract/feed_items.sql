WITH pages AS (
    SELECT capture_id, uid, regexp_extract_all(
        body, '(?s)<div action-data=\\"cur_visible=0\\"   (.*?)<div node-type=\\"feed_list_repeat\\"', 1
    ) AS items
    FROM feed_pages
), items AS (
    SELECT capture_id, uid, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM pages
), found AS (
    SELECT *,
           regexp_extract(item, '(?s)<div class=\\"WB_from S_txt2\\">.*?title=\\"(.*?)\\"', 1) AS shown,
           regexp_extract_all(item, '(?s)<img.*?src=\\"(.*?)\\"', 1) AS images,
           list_transform(
               [
                   regexp_extract_all(item, 'nick-name=\\"(.*?)\\"', 1)[1],
                   regexp_extract_all(item, 'app_source.*?>(.*?)<\\/a>', 1)[1]
               ],
               lambda t: json_extract_string(
                   regexp_replace(to_json(t)::VARCHAR, '\\\\(u[0-9a-fA-F]{4})', '\\\1', 'g'), '$'
               )
           ) AS names,
           list_transform(
               list_transform(
                   ['forward_btn_text', 'comment_btn_text', 'like_status'],
                   lambda node: regexp_extract(item, 'node-type=\\"' || node || '\\"><em>(.*?)<\\/em>', 1)
               ),
               lambda t: coalesce({{compact_count}}, 0)
           ) AS counters
    FROM items
)
SELECT capture_id, item_no::INTEGER AS item_no, uid,
       regexp_extract_all(item, 'mid=\\"(.*?)\\"', 1)[1] AS mid,
       contains(item, 'feedtype=\"top\"') AS pinned,
       names[1] AS screen_name,
       try_strptime(regexp_extract(shown, '^\d{4}-\d\d-\d\d \d\d:\d\d$'), '%Y-%m-%d %H:%M') AS created_at,
       names[2] AS app_source,
       if(len(images) > 1, replace(array_to_string(images[2:], ','), '\/', '/'), NULL) AS pictures,
       counters[1] AS forward_count, counters[2] AS comment_count, counters[3] AS like_count
FROM found
