-- Each variant entry with the price and stock known just before it; both are null for a new variant.
SELECT e.fetch_id, e.variant AS variant_external_id, e.product AS product_external_id, e.position,
       coalesce(lag(e.price) OVER w, CASE WHEN v.id IS NOT NULL THEN coalesce(v.price, 0) END) AS previous_price,
       e.price AS new_price,
       coalesce(lag(e.stock) OVER w, CASE WHEN v.id IS NOT NULL THEN coalesce(v.stock_count, 0) END) AS previous_stock,
       e.stock AS new_stock, e.fetched_at AS changed_at
FROM {{variant_entries}} e
LEFT JOIN products p ON p.external_id = e.product
LEFT JOIN variants v ON v.product_id = p.id AND v.external_id = e.variant
WHERE p.deleted_at IS NULL AND v.deleted_at IS NULL
WINDOW w AS (PARTITION BY e.product, e.variant ORDER BY e.fetched_at, e.fetch_id)
