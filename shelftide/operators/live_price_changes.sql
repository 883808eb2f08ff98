-- The live price changes whose product and variant are live.
SELECT *
FROM price_histories
WHERE deleted_at IS NULL
  AND product_id IN (SELECT id FROM products WHERE deleted_at IS NULL)
  AND variant_id IN (SELECT id FROM variants WHERE deleted_at IS NULL)
