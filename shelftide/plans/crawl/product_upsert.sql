WITH latest AS (
    SELECT *, min(fetched_at) OVER (PARTITION BY product) AS first_seen_at
    FROM {{product_documents}}
    WHERE product NOT IN (SELECT external_id FROM products WHERE deleted_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT p.external_id, p.id AS stored_id, 'kept' AS outcome, p.name, p.description, p.url, p.is_active,
       c.external_id AS category_external_id, brand_external_id, seller_external_id,
       rating, rating_count, favorite_count, comment_count, p.created_at, last_updated
FROM products p LEFT JOIN categories c ON c.id = p.category_id
WHERE p.external_id NOT IN (SELECT product FROM latest)
UNION ALL
SELECT d.product, p.id, if(p.id IS NULL, 'inserted', 'updated'), d.name, d.description, d.url, d.in_stock,
       d.category, d.brand, d.seller, d.rating, d.rating_count, d.favorite_count, d.comment_count,
       coalesce(p.created_at, d.first_seen_at), d.fetched_at
FROM latest d LEFT JOIN products p ON p.external_id = d.product
