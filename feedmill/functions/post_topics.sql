-- The distinct topics in content_topics.
list_distinct(list_filter(
    string_split(content_topics, '#')[:-2], lambda part, i: i % 2 = 0 AND part <> ''
))
