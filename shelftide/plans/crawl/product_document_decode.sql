SELECT fetch_id, product AS external_id, name, description, url, in_stock AS is_active,
       category AS category_external_id, brand AS brand_external_id, seller AS seller_external_id,
       rating, rating_count, favorite_count, comment_count,
       coalesce(len(images), 0)::INT AS image_count, coalesce(len(videos), 0)::INT AS video_count,
       coalesce(len(variants), 0)::INT AS variant_count, fetched_at AS last_updated
FROM {{product_documents}}
