-- The priority list of crawl_priority_schedule, without the choice of the next batch.
WITH written AS (
    SELECT *
    FROM (
        SELECT json_extract_string(content, '$.product_id') AS external_id,
               coalesce(try_cast(json_extract_string(content, '$.priority') AS INT), 0) AS priority,
               'message' AS origin, published_at AS written_at, msg_offset AS serial
        FROM {{checked_messages}}
        WHERE topic = 'product-priorities' AND decodes AND json_extract_string(content, '$.product_id') != ''
        UNION ALL
        SELECT v.external_id, v.priority, 'request', received_at, request_id
        FROM {{priority_request_validation}} v JOIN api_requests USING (request_id)
        WHERE outcome = 'accepted'
    )
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY written_at DESC, origin DESC, serial DESC) = 1
),
unwritten AS (
    SELECT external_id, id IN (SELECT product_id FROM {{followers}}) AS is_followed
    FROM products ANTI JOIN written USING (external_id)
    WHERE deleted_at IS NULL
)
SELECT *, if(priority >= 5, 'high', 'regular') AS tier, if(priority >= 5, 5, 15) AS interval_minutes
FROM (
    SELECT external_id, priority, origin FROM written
    UNION ALL
    SELECT external_id, if(is_followed, 10, 1), if(is_followed, 'favorite', 'listing')
    FROM unwritten
    WHERE is_followed OR external_id IN (SELECT external_id FROM {{listed_products}})
)
