SELECT row_number() OVER (ORDER BY change_percent, h.id)::INT AS place, h.id AS history_id, product_id,
       p.name AS product_name, variant_id, previous_price, new_price, change_percent
FROM price_histories h JOIN products p ON p.id = h.product_id
WHERE change_percent < 0
  AND h.created_at > TIMESTAMP '2025-06-29 12:00:00' AND h.created_at <= TIMESTAMP '2025-06-30 12:00:00'
QUALIFY place <= 5
