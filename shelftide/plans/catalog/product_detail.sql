WITH docs AS {{product_documents}},
video_ids AS (SELECT DISTINCT product, item.id AS id FROM (SELECT product, unnest(videos) AS item FROM docs)),
attribute_ids AS (SELECT DISTINCT product, item.id AS id FROM (SELECT product, unnest(attributes) AS item FROM docs))
SELECT p.id AS product_id, p.external_id, p.name,
       (SELECT c.name FROM categories c WHERE c.id = p.category_id AND c.deleted_at IS NULL) AS category_name,
       (SELECT last(d.brand_name ORDER BY fetched_at, fetch_id) FROM docs d
        WHERE brand = p.brand_external_id AND brand != '') AS brand_name,
       (SELECT last(d.seller_name ORDER BY fetched_at, fetch_id) FROM docs d
        WHERE seller = p.seller_external_id AND seller != '') AS seller_name,
       ARRAY(SELECT {id: i.id, url: i.url, is_main: i.is_main} FROM images i
             WHERE i.product_id = p.id AND i.deleted_at IS NULL ORDER BY i.id) AS images,
       ARRAY(SELECT {id: v.id, external_id: v.external_id, price: v.price, stock_count: v.stock_count} FROM variants v
             WHERE v.product_id = p.id AND v.deleted_at IS NULL ORDER BY v.id) AS variants,
       ARRAY(SELECT x.id FROM video_ids x WHERE product = p.external_id AND x.id != '' ORDER BY 1) AS video_ids,
       ARRAY(SELECT x.id FROM attribute_ids x WHERE product = p.external_id AND x.id != '' ORDER BY 1) AS attribute_ids
FROM products p
WHERE p.deleted_at IS NULL
