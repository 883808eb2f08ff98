SELECT category AS external_id, last(category_name ORDER BY fetched_at, fetch_id) AS name, 0 AS level,
       true AS is_active, min(fetched_at) AS first_seen_at, count(DISTINCT product) AS product_count
FROM {{product_documents}}
WHERE category != '' AND category NOT IN (SELECT external_id FROM categories)
GROUP BY category
