WITH RECURSIVE due AS (
    SELECT user_id, id AS history_id, product_id, variant_id, -change_percent AS discount_percent,
           created_at AS alerted_at
    FROM {{live_price_changes}} JOIN {{followers}} USING (product_id)
    WHERE change_percent <= -10 AND created_at >= followed_at
),
admitted AS (
    SELECT user_id, product_id, min(alerted_at) AS alerted_at FROM due GROUP BY ALL
    UNION ALL
    SELECT user_id, product_id, min(d.alerted_at)
    FROM admitted a JOIN due d USING (user_id, product_id)
    WHERE d.alerted_at > a.alerted_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT * FROM due SEMI JOIN admitted USING (user_id, product_id, alerted_at)
