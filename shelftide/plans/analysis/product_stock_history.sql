SELECT id AS history_id, product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS recency,
       variant_id, previous_stock, new_stock, change_quantity, created_at
FROM stock_histories
WHERE deleted_at IS NULL
