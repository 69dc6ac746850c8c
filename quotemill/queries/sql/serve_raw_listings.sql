SELECT read_id, (row_number() OVER (PARTITION BY read_id ORDER BY object_key))::INT AS place,
    object_key, strlen(body) AS size_bytes, modified_at
FROM read_requests JOIN raw_objects ON starts_with(object_key, coalesce(prefix, ''))
WHERE endpoint = 'raw' AND coalesce(page_limit, 50) BETWEEN 1 AND 500
QUALIFY place <= coalesce(page_limit, 50)
