WITH stored AS (SELECT p.external_id AS product, v.* FROM variants v LEFT JOIN products p ON p.id = v.product_id),
entries AS (
    SELECT *, first_value(product) OVER (PARTITION BY variant ORDER BY fetched_at, fetch_id) AS first_product
    FROM {{variant_entries}}
    WHERE product NOT IN (SELECT external_id FROM products WHERE deleted_at IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY product, variant ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
judged AS (
    SELECT e.*, s.id,
           CASE WHEN e.product != coalesce(s.product, first_product) THEN 'refused' WHEN s.id IS NULL THEN 'inserted'
                WHEN s.deleted_at IS NULL THEN 'updated' ELSE 'kept' END AS outcome
    FROM entries e LEFT JOIN stored s ON s.external_id = e.variant
)
SELECT coalesce(s.product, j.product) AS product_external_id, external_id AS variant_external_id, s.id AS stored_id,
       'kept' AS outcome, s.price, s.original_price, s.discount_rate, stock_count, is_active,
       available, max_months, bank_options
FROM stored s LEFT JOIN judged j ON j.id = s.id AND j.outcome != 'refused'
WHERE product_external_id IS NOT NULL AND j.outcome IS DISTINCT FROM 'updated'
UNION ALL
SELECT product, variant, if(outcome = 'updated', id, NULL), outcome,
       price, original_price, discount_rate, stock, in_stock, installments > 0, installments, 0
FROM judged
WHERE outcome != 'kept'
