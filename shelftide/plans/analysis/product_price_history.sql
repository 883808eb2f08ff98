SELECT id AS history_id, product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY created_at DESC, id DESC) AS recency,
       variant_id, previous_price, new_price, change_percent, created_at
FROM price_histories
WHERE deleted_at IS NULL
