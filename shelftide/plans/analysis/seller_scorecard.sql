WITH offered AS (
    SELECT id AS product_id, seller_external_id AS seller, rating, rating_count
    FROM products
    WHERE deleted_at IS NULL AND seller_external_id IS NOT NULL
),
stock AS (SELECT * FROM offered JOIN variants USING (product_id) WHERE deleted_at IS NULL),
fans AS (SELECT * FROM offered JOIN user_favorites USING (product_id) WHERE deleted_at IS NULL),
moves AS (SELECT * FROM offered JOIN price_histories USING (product_id) WHERE deleted_at IS NULL)
SELECT seller AS seller_external_id, count(*) AS product_count,
       sum(rating * rating_count) FILTER (rating_count > 0)
           / sum(rating_count) FILTER (rating_count > 0 AND rating IS NOT NULL) AS weighted_rating,
       (SELECT count(*) FROM stock x WHERE x.seller = o.seller) AS variant_count,
       (SELECT count(*) FROM stock x WHERE x.seller = o.seller AND stock_count <= 0) AS sold_out_count,
       (SELECT count(DISTINCT user_id) FROM fans x WHERE x.seller = o.seller) AS followers,
       (SELECT count(*) FROM moves x WHERE x.seller = o.seller) AS price_changes,
       (SELECT count(*) FROM moves x WHERE x.seller = o.seller AND change_percent < -30) AS sudden_drops
FROM offered o
GROUP BY seller
