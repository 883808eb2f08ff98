WITH copied AS (
    SELECT 'categories' AS table_name, id, deleted_at FROM categories
    UNION ALL SELECT 'products', id, deleted_at FROM products
    UNION ALL SELECT 'variants', id, deleted_at FROM variants
    UNION ALL SELECT 'images', id, deleted_at FROM images
    UNION ALL SELECT 'users', id, deleted_at FROM users
    UNION ALL SELECT 'user_favorites', id, deleted_at FROM user_favorites
    UNION ALL SELECT 'price_histories', id, deleted_at FROM price_histories
    UNION ALL SELECT 'stock_histories', id, deleted_at FROM stock_histories
    UNION ALL SELECT 'notifications', id, deleted_at FROM notifications
)
SELECT table_name, count(id) AS row_count, count(id) FILTER (deleted_at IS NULL) AS live_rows, max(id) AS max_id
FROM (
    SELECT unnest([
        'categories', 'products', 'variants', 'images', 'users', 'user_favorites', 'price_histories', 'stock_histories',
        'notifications', 'brands', 'sellers', 'videos', 'attributes', 'attribute_values'
    ]) AS table_name
)
LEFT JOIN copied USING (table_name)
GROUP BY table_name
