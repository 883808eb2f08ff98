SELECT created_at::DATE AS change_date, avg(change_quantity) AS avg_change,
       count(*) FILTER (change_quantity > 0) AS increases, count(*) FILTER (change_quantity < 0) AS decreases,
       count(*) FILTER (change_quantity = 0) AS no_change, count(*) AS total_changes
FROM stock_histories
WHERE created_at > TIMESTAMP '2025-05-31 12:00:00' AND created_at <= TIMESTAMP '2025-06-30 12:00:00'
GROUP BY ALL
