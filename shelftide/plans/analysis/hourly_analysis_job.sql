WITH measures AS {{product_measures}}
SELECT *, CASE WHEN finding = 'trending' THEN 8 END AS priority
FROM (
    SELECT 'rising_price' AS finding, product_id, external_id, avg_price_change AS measure
    FROM measures WHERE avg_price_change > 5
    UNION ALL
    SELECT 'falling_stock', product_id, external_id, avg_stock_change FROM measures WHERE avg_stock_change < -10
    UNION ALL
    SELECT 'sudden_drop', product_id, external_id, steepest FROM measures WHERE steepest < -30
    UNION ALL
    SELECT 'sudden_restock', product_id, external_id, largest FROM measures WHERE largest > 100
    UNION ALL
    SELECT 'trending', product_id, external_id, favorite_count FROM measures WHERE favorite_count > 100 AND is_active
)
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY abs(measure) DESC, product_id) <= 100
