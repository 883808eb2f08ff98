SELECT external_id, priority, if(priority >= 5, 'high', 'regular') AS tier, published_at, msg_offset
FROM (
    SELECT *, json_extract_string(content, '$.product_id') AS external_id,
           coalesce(try_cast(json_extract_string(content, '$.priority') AS INT), 0) AS priority
    FROM {{checked_messages}}
    WHERE topic = 'product-priorities' AND decodes
)
WHERE external_id != ''
QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY published_at DESC, msg_offset DESC) = 1
