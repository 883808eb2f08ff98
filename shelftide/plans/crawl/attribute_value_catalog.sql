SELECT attribute_id, attribute_value, value_key, bool_or(variant IS NULL) AS on_product,
       bool_or(variant IS NOT NULL) AS on_variant, count(DISTINCT product) AS product_count
FROM {{attribute_mentions}}
GROUP BY ALL
