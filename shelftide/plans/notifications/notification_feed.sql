SELECT feed.*, p.name AS product_name, p.url AS product_url,
       (SELECT first(i.url ORDER BY i.is_main IS NOT TRUE, i.id) FROM images i
        WHERE i.product_id = p.id AND i.deleted_at IS NULL) AS image_url
FROM (
    SELECT 'PRICE_DROP' AS notification_type, id AS source_id, user_id, product_id, is_read, delivered_at
    FROM notifications
    WHERE deleted_at IS NULL
    UNION ALL
    SELECT notification_type, history_id, user_id, product_id, false, delivered_at FROM {{back_in_stock_notifications}}
) feed
LEFT JOIN products p ON p.id = feed.product_id AND p.deleted_at IS NULL
