SELECT alert.origin, alert.origin_id, user_id, product_id, name AS product_name, alert.variant_id,
       alert.discount_percent
FROM (
    SELECT user_id, product_id, unnest(arg_max(alerts, step)) AS alert
    FROM {{alert_queues}}
    GROUP BY user_id, product_id
)
JOIN products ON id = product_id AND deleted_at IS NULL
