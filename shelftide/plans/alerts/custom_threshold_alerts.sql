WITH RECURSIVE matches AS (
    SELECT msg_offset, user_id, c.id AS history_id, product_id, alert.discount_percent AS threshold,
           -change_percent AS discount_percent, published_at
    FROM {{inspected_changes}} c JOIN {{alert_periods}} USING (product_id)
    WHERE received_at <= published_at AND published_at < superseded_at AND change_percent <= -alert.discount_percent
    QUALIFY age = min(age) OVER (PARTITION BY msg_offset, user_id)
),
fired AS (
    SELECT user_id, product_id, min(published_at) AS published_at FROM matches GROUP BY ALL
    UNION ALL
    SELECT user_id, product_id, min(m.published_at)
    FROM fired f JOIN matches m USING (user_id, product_id)
    WHERE m.published_at > f.published_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT * FROM matches SEMI JOIN fired USING (user_id, product_id, published_at)
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY user_id, product_id, published_at)
