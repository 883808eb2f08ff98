SELECT f.id AS favorite_id, user_id, product_id, 0::BIGINT AS variant_id, 10::DOUBLE AS discount_percent, external_id,
       CASE WHEN p.id IS NOT NULL THEN 10 END AS priority
FROM user_favorites f LEFT JOIN products p ON p.id = f.product_id AND p.deleted_at IS NULL
WHERE f.deleted_at IS NULL
