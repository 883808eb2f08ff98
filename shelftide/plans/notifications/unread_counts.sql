SELECT u.id AS user_id, count(n.id) AS unread_count
FROM users u LEFT JOIN notifications n ON n.user_id = u.id AND n.deleted_at IS NULL AND NOT n.is_read
WHERE u.deleted_at IS NULL
GROUP BY u.id
