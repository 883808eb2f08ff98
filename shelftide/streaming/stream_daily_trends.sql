SELECT measure, created_at::DATE AS change_date, avg(value) AS avg_change, count(*) FILTER (value > 0) AS increases,
       count(*) FILTER (value < 0) AS decreases, count(*) FILTER (value = 0) AS no_change, count(*) AS total_changes
FROM (
    SELECT 'price' AS measure, created_at, change_percent AS value FROM price_histories
    UNION ALL
    SELECT 'stock', created_at, change_quantity FROM stock_histories
)
GROUP BY ALL
