WITH observed AS (
    SELECT id AS variant_id, price AS seen FROM variants
    UNION ALL
    SELECT variant_id, unnest([previous_price, new_price])
    FROM price_histories
    WHERE deleted_at IS NULL AND date_trunc('month', created_at) = DATE '2025-06-01'
)
SELECT variant_id, min(seen) AS lowest_price, max(seen) AS highest_price,
       ((original_price - price) / original_price) * 100 AS claimed_percent,
       original_price > max(seen) AS is_inflated, price = min(seen) AS is_lowest
FROM variants JOIN observed ON variant_id = id
WHERE deleted_at IS NULL AND original_price > price AND price > 0 AND seen > 0
GROUP BY variant_id, price, original_price
