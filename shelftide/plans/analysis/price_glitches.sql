SELECT id AS history_id, variant_id, new_price, median_price,
       if(new_price > 5 * median_price, 'high', 'low') AS direction
FROM (
    SELECT *, median(new_price) OVER (PARTITION BY variant_id) AS median_price
    FROM price_histories
    WHERE deleted_at IS NULL AND new_price IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY variant_id) >= 5
)
WHERE new_price > 5 * median_price OR 5 * new_price < median_price
