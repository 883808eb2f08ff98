SELECT seller AS external_id, seller_name AS name, seller_rating AS rating, positive_ratio, true AS is_active,
       fetched_at AS last_seen_at, count(DISTINCT product) OVER (PARTITION BY seller) AS product_count
FROM {{product_documents}}
WHERE seller != ''
QUALIFY row_number() OVER (PARTITION BY seller ORDER BY fetched_at DESC, fetch_id DESC) = 1
