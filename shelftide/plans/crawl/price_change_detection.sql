SELECT fetch_id, variant_external_id, product_external_id, previous_price, new_price,
       if(previous_price = 0, 0, ((new_price - previous_price) / previous_price) * 100) AS change_percent, changed_at
FROM {{compared_entries}}
WHERE previous_price != new_price
