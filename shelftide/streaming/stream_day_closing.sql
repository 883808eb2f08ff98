WITH changes AS (
    SELECT 'price' AS measure, id, created_at, change_percent AS value FROM price_histories
    UNION ALL
    SELECT 'stock', id, created_at, change_quantity FROM stock_histories
), closings AS (
    SELECT d.measure, change_date, min(c.id) AS closed_by_id
    FROM (SELECT DISTINCT measure, created_at::DATE AS change_date FROM changes) d
    LEFT JOIN changes c ON c.measure = d.measure AND c.created_at >= change_date + INTERVAL 25 HOURS
    GROUP BY ALL
)
SELECT c.measure, change_date,
       CASE WHEN closed_by_id IS NULL THEN 'open'
            WHEN id < closed_by_id THEN 'published' ELSE 'correction' END AS status,
       closed_by_id, avg(value) AS avg_change, count(*) FILTER (value > 0) AS increases,
       count(*) FILTER (value < 0) AS decreases, count(*) FILTER (value = 0) AS no_change, count(*) AS total_changes
FROM changes c JOIN closings d ON d.measure = c.measure AND change_date = created_at::DATE
GROUP BY ALL
