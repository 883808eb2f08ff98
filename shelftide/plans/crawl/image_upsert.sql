WITH saved AS (
    SELECT d.image.id AS external_id, i.id, d.product, coalesce(d.image.url, '') AS url,
           coalesce(d.image.isMain, false) AS is_main
    FROM (SELECT *, unnest(images) AS image, generate_subscripts(images, 1) AS position FROM {{product_documents}}) d
    LEFT JOIN images i ON i.external_id = d.image.id
    WHERE d.image.id != '' AND i.deleted_at IS NULL
      AND d.product NOT IN (SELECT external_id FROM products WHERE deleted_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY d.image.id ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
)
SELECT i.external_id, i.id AS stored_id, 'kept' AS outcome, p.external_id AS product_external_id, i.url, i.is_main
FROM images i LEFT JOIN products p ON p.id = i.product_id
WHERE i.external_id NOT IN (SELECT external_id FROM saved)
UNION ALL
SELECT external_id, id, if(id IS NULL, 'inserted', 'updated'), product, url, is_main FROM saved
