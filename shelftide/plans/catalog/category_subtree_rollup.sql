WITH walks AS {{category_walks}},
members AS (SELECT top_id, id AS product_id FROM walks JOIN products USING (category_id) WHERE deleted_at IS NULL),
fans AS (SELECT top_id, user_id FROM members JOIN {{followers}} USING (product_id)),
moves AS (SELECT top_id, change_percent FROM members JOIN price_histories USING (product_id) WHERE deleted_at IS NULL)
SELECT id AS category_id,
       (SELECT count(*) FROM walks WHERE top_id = c.id) AS category_count,
       (SELECT count(*) FROM members WHERE top_id = c.id) AS product_count,
       (SELECT count(DISTINCT user_id) FROM fans WHERE top_id = c.id) AS followers,
       (SELECT count(change_percent) FROM moves WHERE top_id = c.id) AS price_changes,
       (SELECT avg(change_percent) FROM moves WHERE top_id = c.id) AS avg_change
FROM categories c
WHERE deleted_at IS NULL
