-- Each alert of a user and product, with its age among them, for each period between two of their requests.
SELECT user_id, product_id, received_at, superseded_at, unnest(alerts) AS alert, generate_subscripts(alerts, 1) AS age
FROM (
    SELECT *, lead(received_at, 1, 'infinity') OVER (PARTITION BY user_id, product_id ORDER BY step) AS superseded_at
    FROM {{alert_queues}}
)
