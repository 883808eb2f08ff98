-- The queue of alerts of each user and product: at step 0 from favorites, then after each request in turn.
WITH RECURSIVE requests AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, product_id ORDER BY received_at, request_id) AS step,
           CASE WHEN route = 'delete_alert' THEN NULL
                WHEN (discount_percent > 0) IS NOT TRUE THEN 'bad_discount'
                WHEN (product_id IN (SELECT id FROM products WHERE deleted_at IS NULL)) IS NOT TRUE
                    THEN 'product_not_found'
                WHEN (user_id IN (SELECT id FROM users WHERE deleted_at IS NULL)) IS NOT TRUE THEN 'user_not_found'
                WHEN variant_id > 0 AND variant_id NOT IN (SELECT id FROM variants WHERE deleted_at IS NULL)
                    THEN 'variant_not_found'
                ELSE 'created' END AS checked
    FROM (SELECT DISTINCT * FROM api_requests WHERE route IN ('create_alert', 'delete_alert'))
),
pairs AS (
    SELECT user_id, product_id, id FROM user_favorites WHERE deleted_at IS NULL
    UNION ALL
    SELECT user_id, product_id, NULL FROM requests
),
queues AS (
    SELECT user_id, product_id, 0::BIGINT AS step, NULL::BIGINT AS request_id, '-infinity'::TIMESTAMP AS received_at,
           NULL::VARCHAR AS outcome,
           coalesce(list({origin: 'favorite', origin_id: id, variant_id: 0::BIGINT, discount_percent: 10::DOUBLE}
                         ORDER BY id) FILTER (id IS NOT NULL), []) AS alerts
    FROM pairs
    GROUP BY user_id, product_id
    UNION ALL
    SELECT q.user_id, q.product_id, r.step, r.request_id, r.received_at,
           coalesce(r.checked, if(len(q.alerts) > 0, 'deleted', 'alert_not_found')),
           CASE WHEN r.checked IS NULL THEN q.alerts[2:]
                WHEN r.checked = 'created' THEN list_append(q.alerts, {
                    origin: 'request', origin_id: r.request_id, variant_id: coalesce(r.variant_id, 0),
                    discount_percent: r.discount_percent})
                ELSE q.alerts END
    FROM queues q
    JOIN requests r ON r.user_id IS NOT DISTINCT FROM q.user_id AND r.product_id IS NOT DISTINCT FROM q.product_id
                   AND r.step = q.step + 1
)
SELECT * FROM queues
