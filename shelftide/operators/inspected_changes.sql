-- For each update of a live product, those of its ten latest price changes whose variant is live.
SELECT *
FROM (
    SELECT m.msg_offset, m.published_at, p.name AS product_name, p.url AS product_url, h.*
    FROM {{checked_messages}} m
    JOIN products p ON p.external_id = json_extract_string(m.content, '$.external_id') AND p.deleted_at IS NULL
    JOIN price_histories h ON h.product_id = p.id AND h.created_at <= m.published_at AND h.deleted_at IS NULL
    WHERE m.topic = 'product-updates' AND m.decodes
    QUALIFY row_number() OVER (PARTITION BY m.msg_offset ORDER BY h.created_at DESC, h.id DESC) <= 10
)
WHERE variant_id IN (SELECT id FROM variants WHERE deleted_at IS NULL)
