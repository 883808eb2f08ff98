SELECT finding, window_end, product_id, count(*) AS anomaly_count,
       if(finding = 'sudden_drop', min(value), max(value)) AS extreme
FROM (
    SELECT *, date_trunc('hour', created_at) + to_hours(unnest(range(25))) AS window_end
    FROM (
        SELECT 'sudden_drop' AS finding, product_id, created_at, change_percent AS value
        FROM price_histories WHERE change_percent < -30
        UNION ALL
        SELECT 'sudden_restock', product_id, created_at, change_quantity
        FROM stock_histories WHERE change_quantity > 100
    )
)
WHERE created_at > window_end - INTERVAL 24 HOURS AND created_at <= window_end
GROUP BY finding, window_end, product_id
