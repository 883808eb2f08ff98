SELECT product_id, avg_price_change, avg_stock_change, (avg_price_change > 5) IS TRUE AS rising_price,
       (avg_stock_change < -10) IS TRUE AS falling_stock, (steepest < -30) IS TRUE AS sudden_drop,
       (largest > 100) IS TRUE AS sudden_restock
FROM {{product_measures}}
