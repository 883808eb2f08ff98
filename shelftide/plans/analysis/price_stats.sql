SELECT coalesce(avg(change_percent), 0) AS avg_change, count(*) FILTER (change_percent > 0) AS increases,
       count(*) FILTER (change_percent < 0) AS decreases
FROM price_histories
WHERE deleted_at IS NULL
