SELECT *, units_in_stock * 14 / nullif(units_sold, 0) AS days_left
FROM (
    SELECT id AS product_id,
           (SELECT coalesce(sum(stock_count), 0)::BIGINT FROM variants v
            WHERE v.product_id = p.id AND v.deleted_at IS NULL AND stock_count > 0) AS units_in_stock,
           (SELECT coalesce(-sum(change_quantity), 0)::BIGINT FROM stock_histories h
            WHERE h.product_id = p.id AND h.deleted_at IS NULL AND change_quantity < 0
              AND h.created_at::DATE BETWEEN DATE '2025-06-17' AND DATE '2025-06-30') AS units_sold,
           (SELECT count(*) FROM {{followers}} f WHERE f.product_id = p.id) AS followers
    FROM products p
    WHERE deleted_at IS NULL
)
