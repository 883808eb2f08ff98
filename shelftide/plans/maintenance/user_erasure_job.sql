WITH named AS (
    SELECT m.msg_key,
           if(decodes, nullif(try_cast(json_extract_string(content, '$.user_id') AS BIGINT), 0), NULL) AS user_id
    FROM topic_messages m JOIN {{checked_messages}} USING (topic, msg_offset)
    WHERE topic = 'user-notifications'
)
SELECT id AS user_id, deleted_at,
       (SELECT count(*) FROM user_favorites f WHERE f.user_id = u.id) AS favorites,
       (SELECT count(*) FROM notifications n WHERE n.user_id = u.id) AS notifications,
       (SELECT count(*) FROM api_requests r LEFT JOIN notifications n ON n.id = r.notification_id
        WHERE coalesce(r.user_id, n.user_id) = u.id) AS requests,
       (SELECT count(*) FROM named m
        WHERE if(m.user_id IS NULL, starts_with(msg_key, 'price-drop-' || u.id || '-'), m.user_id = u.id)) AS messages
FROM users u
WHERE deleted_at IS NOT NULL
