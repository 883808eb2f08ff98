SELECT fetch_id, field_name, product AS external_id,
       lag(new_value) OVER (PARTITION BY product, field_name ORDER BY fetched_at, fetch_id) AS old_value,
       new_value, fetched_at AS changed_at
FROM (
    SELECT *, unnest(['name', 'categoryId', 'brandId', 'sellerId', 'isInStock', 'installmentCount']) AS field_name,
           unnest([name, category, brand, seller, in_stock::VARCHAR, installments::VARCHAR]) AS new_value
    FROM {{product_documents}}
)
QUALIFY old_value != new_value
