WITH owned AS (
    SELECT id AS user_id, 'users' AS table_name FROM users
    UNION ALL SELECT user_id, 'user_favorites' FROM user_favorites
    UNION ALL SELECT user_id, 'notifications' FROM notifications
)
SELECT user_id, table_name, count(*) AS rows_removed
FROM owned
WHERE user_id IN (SELECT id FROM users WHERE deleted_at IS NOT NULL)
GROUP BY user_id, table_name
