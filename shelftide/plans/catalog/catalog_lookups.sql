SELECT DISTINCT request_id, route, coalesce(c.id, p.id) IS NOT NULL AS is_found, coalesce(c.id, p.id) AS entity_id,
       coalesce(c.name, p.name) AS name
FROM api_requests r
LEFT JOIN categories c ON route = 'get_category' AND c.external_id = r.external_id AND c.deleted_at IS NULL
LEFT JOIN products p ON route = 'get_product' AND p.external_id = r.external_id AND p.deleted_at IS NULL
WHERE route IN ('get_category', 'get_product')
