SELECT id AS history_id, user_id, product_id, variant_id, new_stock, 'BACK_IN_STOCK' AS notification_type,
       created_at AS delivered_at
FROM stock_histories JOIN {{followers}} USING (product_id)
WHERE deleted_at IS NULL AND previous_stock = 0 AND new_stock > 0 AND followed_at <= created_at
  AND product_id IN (SELECT id FROM products WHERE deleted_at IS NULL)
