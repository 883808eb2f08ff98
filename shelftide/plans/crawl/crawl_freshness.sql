WITH refreshes AS (
    SELECT *, epoch(published_at - lag(published_at) OVER (PARTITION BY external_id ORDER BY published_at)) / 60 AS gap
    FROM (
        SELECT DISTINCT json_extract_string(content, '$.external_id') AS external_id, published_at
        FROM {{checked_messages}}
        WHERE topic = 'product-updates' AND decodes AND published_at <= TIMESTAMP '2025-06-30 12:00:00'
    )
),
paced AS (
    SELECT id AS product_id, external_id, if(id IN (SELECT product_id FROM {{followers}}), 5, 15) AS interval_minutes
    FROM products
    WHERE deleted_at IS NULL
)
SELECT product_id, interval_minutes, count(published_at) AS refreshes, max(published_at) AS last_refresh_at,
       max(gap) AS longest_gap_minutes, count(*) FILTER (gap > interval_minutes) AS late_gaps,
       (max(published_at) + to_minutes(interval_minutes) < TIMESTAMP '2025-06-30 12:00:00') IS NOT FALSE AS is_overdue
FROM paced LEFT JOIN refreshes USING (external_id)
GROUP BY product_id, interval_minutes
