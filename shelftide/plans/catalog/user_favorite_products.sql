SELECT f.user_id, f.product_id, f.followed_at AS favorited_at, p.external_id, p.name,
       min(v.price) FILTER (v.price > 0) AS lowest_price, count(*) FILTER (v.stock_count > 0) > 0 AS in_stock
FROM {{followers}} f
JOIN users u ON u.id = f.user_id AND u.deleted_at IS NULL
JOIN products p ON p.id = f.product_id AND p.deleted_at IS NULL
LEFT JOIN variants v ON v.product_id = p.id AND v.deleted_at IS NULL
GROUP BY ALL
