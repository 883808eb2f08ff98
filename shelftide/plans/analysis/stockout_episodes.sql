SELECT id AS start_id, variant_id, created_at AS started_at, restock.created_at AS ended_at,
       restock.new_stock AS restocked_to, epoch(restock.created_at - created_at) / 3600 AS duration_hours
FROM (
    SELECT *, lag(new_stock) OVER w AS stock_before,
           lead(CASE WHEN new_stock > 0 THEN struct_pack(created_at, new_stock) END IGNORE NULLS) OVER w AS restock
    FROM stock_histories
    WHERE deleted_at IS NULL AND new_stock IS NOT NULL
    WINDOW w AS (PARTITION BY variant_id ORDER BY created_at, id)
)
WHERE new_stock <= 0 AND (stock_before <= 0) IS NOT TRUE
