WITH RECURSIVE matches AS (
    SELECT c.*, user_id, alert.discount_percent AS threshold
    FROM {{document_inspections}} c JOIN {{alert_periods}} USING (product_id)
    WHERE received_at <= fetched_at AND fetched_at < superseded_at AND change_percent <= -alert.discount_percent
    QUALIFY age = min(age) OVER (PARTITION BY fetch_id, user_id)
),
fired AS (
    SELECT user_id, product_id, min(turn) AS turn, min(fetched_at) AS fetched_at FROM matches GROUP BY ALL
    UNION ALL
    SELECT user_id, product_id, min(m.turn), min(m.fetched_at)
    FROM fired f JOIN matches m USING (user_id, product_id)
    WHERE m.fetched_at > f.fetched_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT fetch_id, recency, user_id, product_id, threshold, message, fetched_at AS delivered_at
FROM matches SEMI JOIN fired USING (user_id, turn)
