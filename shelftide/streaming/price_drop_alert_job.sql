WITH RECURSIVE matches AS (
    SELECT * FROM {{inspected_changes}} WHERE change_percent <= -10
    QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY product_id, published_at)
),
fired AS (
    SELECT product_id, min(published_at) AS published_at FROM matches GROUP BY ALL
    UNION ALL
    SELECT product_id, min(m.published_at)
    FROM fired f JOIN matches m USING (product_id)
    WHERE m.published_at > f.published_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT msg_offset, id AS history_id, user_id, product_id, variant_id, previous_price, new_price,
       -change_percent AS discount_percent, product_name, product_url,
       format('price-drop-{}-{}', user_id, product_id) AS record_key, published_at
FROM matches SEMI JOIN fired USING (product_id, published_at) JOIN {{followers}} USING (product_id)
