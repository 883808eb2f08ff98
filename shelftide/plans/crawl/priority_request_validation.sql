WITH checked AS (
    SELECT DISTINCT request_id, received_at, external_id, coalesce(priority, 0) AS priority,
           CASE WHEN priority < 0 OR priority > 10 THEN 'bad_priority'
                WHEN external_id IN (SELECT external_id FROM products WHERE deleted_at IS NULL) THEN 'accepted'
                ELSE 'product_not_found' END AS outcome
    FROM api_requests
    WHERE route = 'set_priority'
)
SELECT request_id, external_id, priority, outcome,
       row_number() OVER (PARTITION BY external_id, outcome ORDER BY received_at DESC, request_id DESC) = 1
           AND outcome = 'accepted' AS is_last
FROM checked
