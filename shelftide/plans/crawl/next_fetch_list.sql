-- For logs that end by 2025-07-08 00:00.
WITH tries AS (
    SELECT target_id AS external_id, max(fetched_at) AS last_fetched_at FROM crawl_responses WHERE kind = 'product'
    GROUP BY ALL
),
ranked AS (SELECT * FROM {{priorities_in_force}}),
listed AS (SELECT * FROM {{listed_products}}),
calls AS (
    SELECT external_id, 'new' AS reason, fetched_at AS called_at
    FROM listed
    WHERE external_id NOT IN (
        SELECT external_id FROM products WHERE deleted_at IS NULL UNION SELECT product FROM {{product_documents}}
    )
    UNION ALL
    SELECT external_id, 'requested', received_at FROM api_requests WHERE route = 'crawl_product'
    UNION ALL
    SELECT external_id, 'requested', fetched_at FROM listed SEMI JOIN {{on_demand_crawl}} USING (fetch_id)
),
reasons AS (
    SELECT external_id, tier AS reason FROM ranked WHERE tier = 'high'
    UNION
    (SELECT external_id, tier FROM ranked LEFT JOIN tries USING (external_id) WHERE tier = 'regular'
     ORDER BY last_fetched_at NULLS FIRST, external_id LIMIT 100)
    UNION
    SELECT external_id, reason FROM calls LEFT JOIN tries USING (external_id)
    WHERE (last_fetched_at < called_at) IS NOT FALSE
    UNION
    SELECT target_id, 'retry' FROM {{crawl_retry_queue}} WHERE kind = 'product' AND next_try_at <= '2025-07-08'
)
SELECT external_id, list(reason ORDER BY reason) AS reasons, priority, last_fetched_at
FROM reasons LEFT JOIN ranked USING (external_id) LEFT JOIN tries USING (external_id)
WHERE external_id != ''
GROUP BY ALL
