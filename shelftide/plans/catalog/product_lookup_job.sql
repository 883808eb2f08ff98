WITH all_documents AS (SELECT * FROM {{product_documents}})
SELECT * FROM (
-- Everything below sees a crawl log without the documents of soft-deleted products.
WITH crawl_responses AS (
    SELECT * FROM main.crawl_responses
    WHERE fetch_id NOT IN (
        SELECT fetch_id FROM all_documents JOIN products ON external_id = product WHERE deleted_at IS NOT NULL
    )
),
saved AS (
    SELECT * FROM {{product_upsert}}
    WHERE external_id NOT IN (SELECT external_id FROM products WHERE deleted_at IS NOT NULL)
),
saved_categories AS (
    SELECT external_id, name, level, is_active FROM categories WHERE deleted_at IS NULL
    UNION ALL
    SELECT external_id, name, 0, true FROM {{category_stubs}}
),
saved_brands AS (SELECT external_id, name, logo_url, true AS is_active FROM {{brand_dimension}}),
saved_sellers AS (SELECT external_id, name, rating, positive_ratio, true AS is_active FROM {{seller_dimension}}),
image_lists AS (
    SELECT product_external_id AS product,
           list({'external_id': external_id, 'url': url, 'is_main': is_main} ORDER BY external_id) AS items
    FROM {{image_upsert}} i ANTI JOIN images d ON d.id = i.stored_id AND d.deleted_at IS NOT NULL
    GROUP BY ALL
),
value_keys AS (
    SELECT product_external_id, variant_external_id, list(value_key ORDER BY value_key) AS items
    FROM {{variant_attribute_links}} GROUP BY ALL
),
variant_lists AS (
    SELECT product_external_id AS product, list({
        'external_id': variant_external_id, 'price': price, 'original_price': original_price,
        'discount_rate': discount_rate, 'stock_count': stock_count, 'is_active': is_active, 'available': available,
        'max_months': max_months, 'bank_options': bank_options, 'value_keys': coalesce(items, [])
    } ORDER BY variant_external_id) AS items
    FROM {{variant_upsert}} v LEFT JOIN value_keys USING (product_external_id, variant_external_id)
    ANTI JOIN variants d ON d.id = v.stored_id AND d.deleted_at IS NOT NULL
    WHERE outcome != 'refused'
    GROUP BY ALL
),
video_lists AS (
    SELECT product_external_id AS product, list({'external_id': external_id, 'url': url} ORDER BY external_id) AS items
    FROM {{product_videos}} GROUP BY ALL
),
attribute_lists AS (
    SELECT product_external_id AS product,
           list({'external_id': attribute_id, 'name': attribute_name, 'attribute_values': attribute_values}
                ORDER BY attribute_id) AS items
    FROM {{product_attribute_links}} GROUP BY ALL
),
related_lists AS (
    SELECT product, list(DISTINCT other ORDER BY other) AS items
    FROM (SELECT product, unnest(related) AS other FROM all_documents)
    WHERE other != product AND other IN (SELECT external_id FROM saved)
    GROUP BY ALL
),
answers AS (
    SELECT p.external_id, true AS is_found, p.name, description, url, p.is_active, p.rating, rating_count,
           favorite_count, comment_count, last_updated,
           if(c.external_id IS NULL, NULL, c) AS category, if(b.external_id IS NULL, NULL, b) AS brand,
           if(s.external_id IS NULL, NULL, s) AS seller, coalesce(i.items, []) AS images,
           coalesce(m.items, []) AS videos, coalesce(v.items, []) AS variants, coalesce(a.items, []) AS attributes,
           coalesce(r.items, []) AS related_ids
    FROM saved p
    LEFT JOIN saved_categories c ON c.external_id = category_external_id
    LEFT JOIN saved_brands b ON b.external_id = brand_external_id
    LEFT JOIN saved_sellers s ON s.external_id = seller_external_id
    LEFT JOIN image_lists i ON i.product = p.external_id
    LEFT JOIN video_lists m ON m.product = p.external_id
    LEFT JOIN variant_lists v ON v.product = p.external_id
    LEFT JOIN attribute_lists a ON a.product = p.external_id
    LEFT JOIN related_lists r ON r.product = p.external_id
)
SELECT * REPLACE (is_found IS TRUE AS is_found)
FROM (SELECT DISTINCT request_id, external_id FROM api_requests WHERE route = 'get_product')
LEFT JOIN answers USING (external_id)
)
