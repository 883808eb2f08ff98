SELECT count(*) AS total_favorites, count(DISTINCT user_id) AS users_with_favorites
FROM user_favorites
WHERE deleted_at IS NULL
