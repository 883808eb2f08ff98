WITH latest AS (
    SELECT product, fetch_id, fetched_at
    FROM {{product_documents}}
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT v.id AS variant_id, v.product_id, v.external_id AS variant_external_id, v.price, v.stock_count,
       max(e.fetched_at) AS last_seen_at, latest.fetched_at AS last_crawled_at
FROM variants v
JOIN products p ON p.id = v.product_id AND p.deleted_at IS NULL
JOIN latest ON latest.product = p.external_id
LEFT JOIN {{variant_entries}} e ON e.product = p.external_id AND e.variant = v.external_id
WHERE v.deleted_at IS NULL
GROUP BY ALL
HAVING count(*) FILTER (e.fetch_id = latest.fetch_id) = 0
