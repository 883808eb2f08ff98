SELECT count(*) AS total_products, count(*) FILTER (is_active) AS active_products,
       count(*) FILTER (created_at > TIMESTAMP '2025-06-29 12:00:00') AS new_products,
       count(*) FILTER (updated_at > TIMESTAMP '2025-06-29 12:00:00' AND updated_at <= TIMESTAMP '2025-06-30 12:00:00'
                        AND updated_at != created_at) AS updated_products
FROM products
WHERE deleted_at IS NULL AND created_at <= TIMESTAMP '2025-06-30 12:00:00'
