WITH known AS (
    SELECT 'stored' AS origin, id AS source_id, user_id, product_id, message, delivered_at, is_read, deleted_at
    FROM notifications
    UNION ALL
    SELECT 'message', msg_offset, user_id, product_id, message, delivered_at, false, NULL
    FROM {{notification_ingest_job}}
), expiring AS (
    SELECT *, (
        SELECT min(midnight)
        FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-08', INTERVAL 1 DAY) cleanups(midnight)
        WHERE delivered_at < midnight - INTERVAL 30 DAYS
    ) AS expired_at
    FROM known
), asked AS (
    SELECT n.*, received_at FROM expiring n JOIN api_requests r ON r.notification_id = n.source_id
    WHERE route = 'mark_read' AND origin = 'stored'
    UNION ALL
    SELECT n.*, received_at FROM expiring n JOIN api_requests r ON r.user_id = n.user_id
    WHERE route = 'mark_all_read' AND NOT is_read
), reached AS (
    SELECT origin, source_id, min(received_at) AS reached_at FROM asked
    WHERE deleted_at IS NULL AND received_at BETWEEN delivered_at AND TIMESTAMP '2025-07-08'
      AND (expired_at IS NULL OR received_at < expired_at)
    GROUP BY ALL
)
SELECT origin, source_id, user_id, product_id, message, delivered_at, if(reached_at IS NULL, is_read, true) AS is_read,
       CASE WHEN n.is_read IS NOT TRUE THEN reached_at END AS marked_at, coalesce(deleted_at, expired_at) AS deleted_at
FROM expiring n LEFT JOIN reached USING (origin, source_id)
