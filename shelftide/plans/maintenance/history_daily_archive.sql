SELECT measure, created_at::DATE AS change_date, count(*) AS row_count, count(DISTINCT variant_id) AS variant_count,
       min(id) AS min_id, max(id) AS max_id
FROM (
    SELECT 'price' AS measure, id, variant_id, created_at FROM price_histories
    UNION ALL
    SELECT 'stock', id, variant_id, created_at FROM stock_histories
)
GROUP BY ALL
