-- Those of the ten latest price changes after each document that can match an alert, with their wording.
WITH docs AS (
    SELECT fetch_id, fetched_at, d.name, p.id AS product_id, row_number() OVER (ORDER BY fetched_at, fetch_id) AS turn
    FROM {{product_documents}} d JOIN products p ON p.external_id = d.product AND p.deleted_at IS NULL
),
changes AS (
    SELECT product_id, 0 AS turn, row_number() OVER (ORDER BY created_at, id) AS position, previous_price, new_price,
           change_percent, variant_id IN (SELECT id FROM variants WHERE deleted_at IS NULL) AS can_match
    FROM price_histories
    WHERE deleted_at IS NULL
    UNION ALL
    SELECT product_id, turn, position, previous_price, new_price,
           if(previous_price = 0, 0, ((new_price - previous_price) / previous_price) * 100), true
    FROM {{compared_entries}} JOIN docs USING (fetch_id)
    WHERE previous_price != new_price
)
SELECT d.*, change_percent,
       row_number() OVER (PARTITION BY fetch_id ORDER BY c.turn DESC, position DESC)::INT AS recency,
       printf('Price drop alert: %s is now %.2f (was %.2f, %.1f%% discount)',
              name, coalesce(new_price, 0), coalesce(previous_price, 0), -change_percent) AS message
FROM docs d JOIN changes c ON c.product_id = d.product_id AND c.turn <= d.turn
QUALIFY recency <= 10 AND can_match
