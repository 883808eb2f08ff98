WITH prices AS (
    SELECT variant_id, created_at AS valid_from, arg_max(new_price, id) AS price
    FROM price_histories
    WHERE deleted_at IS NULL AND new_price IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT * FROM prices QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY variant_id ORDER BY valid_from)
)
SELECT variant_id, valid_from, lead(valid_from) OVER (PARTITION BY variant_id ORDER BY valid_from) AS valid_to, price
FROM starts
