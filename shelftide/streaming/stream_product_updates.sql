SELECT fetch_id, product AS record_key, name, in_stock AS is_active, fetched_at AS last_updated
FROM {{product_documents}}
WHERE product NOT IN (SELECT external_id FROM products WHERE deleted_at IS NOT NULL)
