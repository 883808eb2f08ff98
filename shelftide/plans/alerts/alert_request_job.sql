SELECT request_id, outcome,
       outcome = 'created' AND followed_at IS NULL
           AND step = min(step) OVER (PARTITION BY user_id, product_id, outcome) AS favorite_added,
       len(alerts) AS alerts_after
FROM {{alert_queues}} LEFT JOIN {{followers}} USING (user_id, product_id)
WHERE step > 0
