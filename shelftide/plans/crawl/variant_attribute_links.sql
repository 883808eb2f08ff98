WITH mentions AS {{attribute_mentions}}
SELECT DISTINCT product AS product_external_id, variant AS variant_external_id, value_key,
       EXISTS (
           SELECT 1 FROM mentions own
           WHERE own.variant IS NULL AND own.product = m.product AND own.value_key = m.value_key
       ) AS shared_with_product
FROM mentions m
WHERE variant IS NOT NULL
