SELECT * EXCLUDE (position)
FROM {{compared_entries}}
WHERE previous_price != new_price OR previous_stock != new_stock
