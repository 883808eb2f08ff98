SELECT brand AS external_id, brand_name AS name, logo_url, true AS is_active, fetched_at AS last_seen_at,
       count(DISTINCT product) OVER (PARTITION BY brand) AS product_count
FROM {{product_documents}}
WHERE brand != ''
QUALIFY row_number() OVER (PARTITION BY brand ORDER BY fetched_at DESC, fetch_id DESC) = 1
