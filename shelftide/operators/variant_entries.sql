-- The variants of each document that have an id; of a repeated id, the last.
SELECT fetch_id, fetched_at, product, installments, position, v.id AS variant, v.attributes AS attributes,
       coalesce(v.price, 0) AS price, coalesce(v.originalPrice, 0) AS original_price,
       coalesce(v.discountRate, 0) AS discount_rate, coalesce(v.stockCount, 0) AS stock,
       coalesce(v.isInStock, false) AS in_stock
FROM (SELECT *, unnest(variants) AS v, generate_subscripts(variants, 1) AS position FROM {{product_documents}})
WHERE v.id != ''
QUALIFY position = max(position) OVER (PARTITION BY fetch_id, v.id)
