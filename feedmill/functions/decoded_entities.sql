-- The text t with the five entities decoded that escaping for HTML produces.
replace(replace(replace(replace(replace(
    t, '&quot;', '"'), '&#x27;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
