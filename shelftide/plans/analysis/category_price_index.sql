WITH basket AS (
    SELECT v.id AS variant_id, category_id, count(*) OVER (PARTITION BY category_id) AS variant_count
    FROM variants v JOIN products p ON p.id = v.product_id
    WHERE v.deleted_at IS NULL AND p.deleted_at IS NULL AND category_id IS NOT NULL
),
moves AS (
    SELECT DISTINCT category_id, variant_count, variant_id, created_at, previous_price, new_price
    FROM price_histories JOIN basket USING (variant_id)
    WHERE deleted_at IS NULL AND previous_price > 0 AND new_price > 0
)
SELECT d.*, (
    SELECT 100 * product((new_price / previous_price) ** (1 / m.variant_count))
    FROM moves m
    WHERE m.category_id = d.category_id AND m.created_at::DATE <= d.index_date
) AS price_index
FROM (
    SELECT category_id, created_at::DATE AS index_date, variant_count, count(*) AS change_count FROM moves GROUP BY ALL
) d
