WITH changes AS (
    SELECT 'price' AS measure, h.id, variant_id, h.created_at, previous_price AS old, new_price AS new,
           v.id IS NOT NULL AND v.price IS DISTINCT FROM new_price AS disagrees
    FROM price_histories h LEFT JOIN variants v ON v.id = variant_id AND v.deleted_at IS NULL
    WHERE h.deleted_at IS NULL
    UNION ALL
    SELECT 'stock', h.id, variant_id, h.created_at, previous_stock, new_stock,
           v.id IS NOT NULL AND v.stock_count IS DISTINCT FROM new_stock
    FROM stock_histories h LEFT JOIN variants v ON v.id = variant_id AND v.deleted_at IS NULL
    WHERE h.deleted_at IS NULL
),
chained AS (
    SELECT *, old = lag(old) OVER w AND new = lag(new) OVER w AS is_repeat, old != lag(new) OVER w AS is_loose,
           lead(id) OVER w IS NULL AS is_last
    FROM changes
    WHERE old IS NOT NULL AND new IS NOT NULL
    WINDOW w AS (PARTITION BY measure, variant_id ORDER BY created_at, id)
)
SELECT measure, id AS history_id, 'incomplete' AS problem, variant_id FROM changes WHERE old IS NULL OR new IS NULL
UNION ALL SELECT measure, id, 'repeat', variant_id FROM chained WHERE is_repeat
UNION ALL SELECT measure, id, 'gap', variant_id FROM chained WHERE is_loose AND NOT is_repeat
UNION ALL SELECT measure, id, 'stale_variant', variant_id FROM chained WHERE is_last AND disagrees
