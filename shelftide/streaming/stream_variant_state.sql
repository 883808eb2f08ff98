SELECT product AS product_external_id, variant AS variant_external_id, fetch_id, price, stock, fetched_at AS seen_at
FROM {{variant_entries}}
QUALIFY row_number() OVER (PARTITION BY product, variant ORDER BY fetched_at DESC, fetch_id DESC) = 1
