WITH RECURSIVE drops AS (SELECT * FROM {{live_price_changes}} WHERE change_percent <= -10),
admitted AS (
    SELECT product_id, min(created_at) AS created_at FROM drops GROUP BY ALL
    UNION ALL
    SELECT product_id, min(d.created_at)
    FROM admitted a JOIN drops d USING (product_id)
    WHERE d.created_at > a.created_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT id AS history_id, user_id, product_id, variant_id, -change_percent AS discount_percent,
       format('price-drop-{}-{}', user_id, product_id) AS record_key, created_at AS alerted_at
FROM drops SEMI JOIN admitted USING (product_id, created_at) JOIN {{followers}} USING (product_id)
