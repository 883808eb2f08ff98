-- Every attribute with an id in any document, on a variant or (with a null variant) on the product itself.
SELECT fetch_id, fetched_at, product, variant, position, a.id AS attribute_id, coalesce(a.name, '') AS attribute_name,
       coalesce(a.value, '') AS attribute_value,
       a.id || '-' || replace(url_encode(coalesce(a.value, '')), '%20', '+') AS value_key
FROM (
    SELECT *, unnest(attributes) AS a, generate_subscripts(attributes, 1) AS position
    FROM (
        SELECT fetch_id, fetched_at, product, NULL AS variant, attributes FROM {{product_documents}}
        UNION ALL
        SELECT fetch_id, fetched_at, product, variant, attributes FROM {{variant_entries}}
    )
)
WHERE a.id != ''
