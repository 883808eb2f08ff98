WITH requests AS (
    SELECT DISTINCT *, route = 'crawl_product'
        OR (external_id IN (SELECT external_id FROM categories WHERE deleted_at IS NULL)) IS TRUE AS is_valid
    FROM api_requests
    WHERE route IN ('crawl_category', 'crawl_product')
),
served AS (
    SELECT request_id, route, fetch_id,
           CASE WHEN NOT is_valid THEN 'category_not_found' WHEN fetch_id IS NULL THEN 'pending'
                WHEN http_status = 200 AND decodes THEN 'done' ELSE 'failed' END AS outcome,
           if(kind = 'product', [json_extract_string(content, '$.id')],
              json_extract_string(content, '$.products[*].id')) AS ids
    FROM requests q
    LEFT JOIN {{checked_responses}} r ON is_valid AND r.target_id = q.external_id AND r.fetched_at >= q.received_at
                                     AND r.kind = if(route = 'crawl_product', 'product', 'listing')
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY fetched_at, fetch_id) = 1
)
SELECT request_id, route, outcome, fetch_id,
       if(outcome = 'done', list_sort(list_distinct([id FOR id IN ids IF id != ''])), []) AS product_ids
FROM served
