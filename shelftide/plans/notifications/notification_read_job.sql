WITH reached AS (
    SELECT n.id, received_at FROM notifications n JOIN api_requests r ON r.notification_id = n.id
    WHERE route = 'mark_read' AND delivered_at <= received_at
    UNION ALL
    SELECT n.id, received_at FROM notifications n JOIN api_requests r USING (user_id)
    WHERE route = 'mark_all_read' AND delivered_at <= received_at AND NOT is_read
)
SELECT id AS notification_id, user_id, if(count(received_at) > 0, true, n.is_read) AS is_read,
       min(received_at) FILTER (n.is_read IS NOT TRUE) AS marked_at
FROM notifications n LEFT JOIN reached USING (id)
WHERE deleted_at IS NULL
GROUP BY id, user_id, n.is_read
