SELECT msg_offset, coalesce(alert.user_id, 0) AS user_id, coalesce(alert.product_id, 0) AS product_id,
       printf('Price drop alert: %s is now %.2f (was %.2f, %.1f%% discount)', coalesce(alert.product_name, ''),
              coalesce(alert.new_price, 0), coalesce(alert.previous_price, 0),
              coalesce(alert.discount_percent, 0)) AS message,
       false AS is_read, published_at AS delivered_at
FROM (
    SELECT *, from_json(content, '{"user_id": "BIGINT", "product_id": "BIGINT", "product_name": "VARCHAR",
        "previous_price": "DOUBLE", "new_price": "DOUBLE", "discount_percent": "DOUBLE"}') AS alert
    FROM {{checked_messages}}
    WHERE topic = 'user-notifications' AND decodes
)
