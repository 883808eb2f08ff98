WITH RECURSIVE settings AS (
    SELECT threshold, unnest([6, 24, 72]) AS cooldown_hours FROM (SELECT unnest([5, 10, 20, 30, 50]) AS threshold)
),
drops AS (
    SELECT threshold, cooldown_hours, product_id, created_at
    FROM settings JOIN {{live_price_changes}} ON change_percent <= -threshold
),
admitted AS (
    SELECT threshold, cooldown_hours, product_id, min(created_at) AS created_at FROM drops GROUP BY ALL
    UNION ALL
    SELECT threshold, cooldown_hours, product_id, min(d.created_at)
    FROM admitted a JOIN drops d USING (threshold, cooldown_hours, product_id)
    WHERE d.created_at > a.created_at + to_hours(cooldown_hours)
    GROUP BY ALL
),
alerts AS (
    SELECT *
    FROM drops
    JOIN admitted USING (threshold, cooldown_hours, product_id, created_at)
    JOIN {{followers}} USING (product_id)
)
SELECT threshold, cooldown_hours, count(DISTINCT (product_id, created_at)) FILTER (user_id IS NOT NULL) AS firings,
       count(user_id) AS alerts, count(DISTINCT user_id) AS users_reached
FROM settings LEFT JOIN alerts USING (threshold, cooldown_hours)
GROUP BY ALL
