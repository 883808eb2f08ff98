SELECT fetch_id, variant_external_id, product_external_id, previous_stock, new_stock,
       new_stock::BIGINT - previous_stock AS change_quantity, changed_at
FROM {{compared_entries}}
WHERE previous_stock != new_stock
