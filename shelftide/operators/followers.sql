-- Each user with a live favorite of a product, and since when.
SELECT product_id, user_id, min(created_at) AS followed_at
FROM user_favorites
WHERE deleted_at IS NULL
GROUP BY ALL
