SELECT row_number() OVER (ORDER BY count(*) DESC, product_id)::INT AS place, product_id, name, count(*) AS favorites
FROM user_favorites f JOIN products p ON p.id = f.product_id
GROUP BY product_id, name
QUALIFY place <= 5
