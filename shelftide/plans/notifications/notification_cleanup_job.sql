SELECT id AS notification_id, user_id,
       CASE WHEN n.deleted_at IS NOT NULL THEN 'already_deleted'
            WHEN delivered_at < TIMESTAMP '2025-05-31 12:00:00' THEN 'expired' ELSE 'kept' END AS outcome,
       if(outcome = 'expired', TIMESTAMP '2025-06-30 12:00:00', n.deleted_at) AS deleted_at
FROM notifications n
