WITH links AS (
    SELECT a.id AS product_id, b.id AS related_product_id, max(fetched_at) AS last_seen_at
    FROM (SELECT product, fetched_at, unnest(related) AS other FROM {{product_documents}})
    JOIN products a ON a.external_id = product AND a.deleted_at IS NULL
    JOIN products b ON b.external_id = other AND b.deleted_at IS NULL
    WHERE a.id != b.id
    GROUP BY ALL
)
SELECT *, EXISTS (
    SELECT 1 FROM links back WHERE back.product_id = l.related_product_id AND back.related_product_id = l.product_id
) AS is_mutual
FROM links l
