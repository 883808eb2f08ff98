WITH shelf AS (
    SELECT d::DATE AS closing_date, p.category_id, v.id AS variant_id, v.price, v.stock_count
    FROM range(DATE '2025-06-01', DATE '2025-07-01', INTERVAL 1 DAY) days(d)
    JOIN variants v ON v.created_at::DATE <= d AND v.deleted_at IS NULL
    JOIN products p ON p.id = v.product_id AND p.deleted_at IS NULL
),
prices AS (
    SELECT closing_date, s.variant_id,
           CASE WHEN count(*) FILTER (created_at::DATE <= closing_date) > 0
                    THEN last(new_price ORDER BY created_at, id) FILTER (created_at::DATE <= closing_date)
                WHEN count(id) > 0 THEN first(previous_price ORDER BY created_at, id)
                ELSE s.price END AS closing_price
    FROM shelf s LEFT JOIN price_histories h ON h.variant_id = s.variant_id AND h.deleted_at IS NULL
    GROUP BY closing_date, s.variant_id, s.price
),
stocks AS (
    SELECT closing_date, s.variant_id,
           CASE WHEN count(*) FILTER (created_at::DATE <= closing_date) > 0
                    THEN last(new_stock ORDER BY created_at, id) FILTER (created_at::DATE <= closing_date)
                WHEN count(id) > 0 THEN first(previous_stock ORDER BY created_at, id)
                ELSE s.stock_count END AS stock
    FROM shelf s LEFT JOIN stock_histories h ON h.variant_id = s.variant_id AND h.deleted_at IS NULL
    GROUP BY closing_date, s.variant_id, s.stock_count
)
SELECT closing_date, category_id, count(*) AS variant_count, count(*) FILTER (stock > 0) AS in_stock_count,
       coalesce(sum(stock) FILTER (stock > 0), 0)::BIGINT AS units,
       coalesce(sum(closing_price * stock) FILTER (stock > 0), 0) AS stock_value
FROM shelf JOIN prices USING (closing_date, variant_id) JOIN stocks USING (closing_date, variant_id)
GROUP BY ALL
