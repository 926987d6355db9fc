SELECT * FROM stored_edges
QUALIFY row_number() OVER (PARTITION BY friendship, uid, id ORDER BY crawled_at DESC) = 1
