WITH changes AS (
    SELECT date_trunc('week', h.created_at)::DATE AS week_start, category_id, brand_external_id, product_id,
           change_percent, unnest(['category_brand', 'category', 'brand', 'all']) AS grain
    FROM price_histories h JOIN products p ON p.id = h.product_id
    WHERE h.deleted_at IS NULL AND p.deleted_at IS NULL AND change_percent IS NOT NULL
)
SELECT week_start, grain, CASE WHEN grain LIKE 'category%' THEN category_id END AS category_id,
       CASE WHEN grain LIKE '%brand' THEN brand_external_id END AS brand_external_id,
       count(*) AS change_count, count(DISTINCT product_id) AS product_count,
       count(*) FILTER (change_percent <= -10) AS drop_count, avg(change_percent) AS avg_change
FROM changes
GROUP BY ALL
