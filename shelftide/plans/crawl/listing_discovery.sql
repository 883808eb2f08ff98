SELECT l.external_id, if(p.id IS NULL, 'fetch', 'known') AS decision,
       CASE WHEN p.id IN (SELECT product_id FROM {{followers}}) THEN 10 WHEN p.id IS NOT NULL THEN 1 END AS priority,
       count(*) OVER (PARTITION BY l.external_id) AS listings, fetched_at AS first_listed_at,
       target_id AS category_external_id
FROM {{listed_products}} l
LEFT JOIN products p ON p.external_id = l.external_id AND p.deleted_at IS NULL
QUALIFY row_number() OVER (PARTITION BY l.external_id ORDER BY fetched_at, fetch_id) = 1
