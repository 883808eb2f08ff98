WITH prices AS (
    SELECT f.id AS favorite_id,
           CASE WHEN count(*) FILTER (h.created_at <= f.created_at) > 0
                    THEN last(h.new_price ORDER BY h.created_at, h.id) FILTER (h.created_at <= f.created_at)
                WHEN count(h.id) > 0 THEN first(h.previous_price ORDER BY h.created_at, h.id)
                ELSE v.price END AS price
    FROM user_favorites f
    JOIN variants v ON v.product_id = f.product_id AND v.created_at <= f.created_at AND v.deleted_at IS NULL
    LEFT JOIN price_histories h ON h.variant_id = v.id AND h.deleted_at IS NULL
    GROUP BY f.id, v.id, v.price
)
SELECT *, ((price_now - price_then) / price_then) * 100 AS change_percent
FROM (
    SELECT f.id AS favorite_id, user_id, product_id,
           (SELECT min(price) FROM prices WHERE prices.favorite_id = f.id AND price > 0) AS price_then,
           (SELECT min(price) FROM variants v
            WHERE v.product_id = f.product_id AND v.deleted_at IS NULL AND price > 0) AS price_now
    FROM user_favorites f
    WHERE deleted_at IS NULL AND product_id IN (SELECT id FROM products WHERE deleted_at IS NULL)
)
