WITH docs AS (
    SELECT fetch_id, product, row_number() OVER (PARTITION BY product ORDER BY fetched_at, fetch_id) = 1 AS is_first
    FROM {{product_documents}}
),
compared AS {{compared_entries}}
SELECT r.fetch_id, d.product AS external_id,
       CASE WHEN r.http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT r.decodes THEN 'malformed'
            WHEN d.product IS NULL THEN 'missing_id'
            WHEN p.deleted_at IS NOT NULL THEN 'deleted_product'
            WHEN p.id IS NULL AND d.is_first THEN 'inserted'
            ELSE 'updated' END AS outcome,
       (SELECT count(*) FROM compared c WHERE c.fetch_id = r.fetch_id AND previous_price != new_price) AS price_changes,
       (SELECT count(*) FROM compared c WHERE c.fetch_id = r.fetch_id AND previous_stock != new_stock) AS stock_changes
FROM {{checked_responses}} r
LEFT JOIN docs d USING (fetch_id)
LEFT JOIN products p ON p.external_id = d.product
WHERE r.kind = 'product'
