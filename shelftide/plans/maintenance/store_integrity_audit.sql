WITH pointers(relation, deleted_at, id) AS (
    SELECT 'categories.parent_id', deleted_at, parent_id FROM categories
    UNION ALL SELECT 'products.category_id', deleted_at, category_id FROM products
    UNION ALL SELECT 'variants.product_id', deleted_at, product_id FROM variants
    UNION ALL SELECT 'images.product_id', deleted_at, product_id FROM images
    UNION ALL SELECT 'user_favorites.product_id', deleted_at, product_id FROM user_favorites
    UNION ALL SELECT 'user_favorites.user_id', deleted_at, user_id FROM user_favorites
    UNION ALL SELECT 'price_histories.product_id', deleted_at, product_id FROM price_histories
    UNION ALL SELECT 'price_histories.variant_id', deleted_at, variant_id FROM price_histories
    UNION ALL SELECT 'stock_histories.product_id', deleted_at, product_id FROM stock_histories
    UNION ALL SELECT 'stock_histories.variant_id', deleted_at, variant_id FROM stock_histories
    UNION ALL SELECT 'notifications.product_id', deleted_at, product_id FROM notifications
    UNION ALL SELECT 'notifications.user_id', deleted_at, user_id FROM notifications
),
targets(target, id, deleted_at) AS (
    SELECT 'categories', id, deleted_at FROM categories
    UNION ALL SELECT 'products', id, deleted_at FROM products
    UNION ALL SELECT 'variants', id, deleted_at FROM variants
    UNION ALL SELECT 'users', id, deleted_at FROM users
),
relations(target, relation) AS (
    SELECT 'categories', unnest(['categories.parent_id', 'products.category_id'])
    UNION ALL SELECT 'products', unnest(['variants', 'images', 'user_favorites', 'price_histories', 'stock_histories',
                                         'notifications']) || '.product_id'
    UNION ALL SELECT 'variants', unnest(['price_histories', 'stock_histories']) || '.variant_id'
    UNION ALL SELECT 'users', unnest(['user_favorites', 'notifications']) || '.user_id'
)
SELECT r.relation, count(p.relation) AS live_rows, count(p.relation) - count(p.id) AS null_refs,
       count(p.id) - count(t.id) AS missing_refs, count(t.deleted_at) AS deleted_refs
FROM relations r
LEFT JOIN pointers p ON p.relation = r.relation AND p.deleted_at IS NULL
LEFT JOIN targets t ON t.target = r.target AND t.id = p.id
GROUP BY r.relation
