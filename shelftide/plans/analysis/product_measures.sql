-- Every stored product with the measures that findings are based on.
WITH prices AS (
    SELECT product_id, avg(change_percent) AS avg_price_change,
           min(change_percent) FILTER (created_at > TIMESTAMP '2025-06-29 12:00:00') AS steepest
    FROM price_histories
    WHERE created_at <= TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY ALL
),
stocks AS (
    SELECT product_id, avg(change_quantity) AS avg_stock_change,
           max(change_quantity) FILTER (created_at > TIMESTAMP '2025-06-29 12:00:00') AS largest
    FROM stock_histories
    WHERE created_at <= TIMESTAMP '2025-06-30 12:00:00'
    GROUP BY ALL
)
SELECT *
FROM (SELECT id AS product_id, external_id, is_active, favorite_count FROM products)
LEFT JOIN prices USING (product_id)
LEFT JOIN stocks USING (product_id)
