-- The product responses that succeeded, decode and have an id. Lists may be null or hold nulls.
WITH parsed AS (
    SELECT fetch_id, fetched_at, from_json(content, '{
        "id": "VARCHAR", "name": "VARCHAR", "description": "VARCHAR", "url": "VARCHAR",
        "categoryId": "VARCHAR", "categoryName": "VARCHAR", "brandId": "VARCHAR", "brandName": "VARCHAR",
        "brandLogoUrl": "VARCHAR", "sellerId": "VARCHAR", "sellerName": "VARCHAR", "sellerRating": "DOUBLE",
        "positiveRatio": "DOUBLE", "rating": "DOUBLE", "ratingCount": "INTEGER", "favoriteCount": "INTEGER",
        "commentCount": "INTEGER", "installmentCount": "INTEGER", "isInStock": "BOOLEAN",
        "images": [{"id": "VARCHAR", "url": "VARCHAR", "isMain": "BOOLEAN"}],
        "videos": [{"id": "VARCHAR", "url": "VARCHAR"}],
        "variants": [{"id": "VARCHAR", "price": "DOUBLE", "originalPrice": "DOUBLE", "discountRate": "INTEGER",
                      "stockCount": "INTEGER", "isInStock": "BOOLEAN",
                      "attributes": [{"name": "VARCHAR", "id": "VARCHAR", "value": "VARCHAR"}]}],
        "attributes": [{"name": "VARCHAR", "id": "VARCHAR", "value": "VARCHAR"}],
        "relatedProductIds": ["VARCHAR"]}') AS d
    FROM {{checked_responses}}
    WHERE kind = 'product' AND http_status = 200 AND decodes
)
SELECT fetch_id, fetched_at, d.id AS product,
       coalesce(d.name, '') AS name, coalesce(d.description, '') AS description, coalesce(d.url, '') AS url,
       coalesce(d.categoryId, '') AS category, coalesce(d.categoryName, '') AS category_name,
       coalesce(d.brandId, '') AS brand, coalesce(d.brandName, '') AS brand_name,
       coalesce(d.brandLogoUrl, '') AS logo_url,
       coalesce(d.sellerId, '') AS seller, coalesce(d.sellerName, '') AS seller_name,
       coalesce(d.sellerRating, 0) AS seller_rating, coalesce(d.positiveRatio, 0) AS positive_ratio,
       coalesce(d.rating, 0) AS rating, coalesce(d.ratingCount, 0) AS rating_count,
       coalesce(d.favoriteCount, 0) AS favorite_count, coalesce(d.commentCount, 0) AS comment_count,
       coalesce(d.installmentCount, 0) AS installments, coalesce(d.isInStock, false) AS in_stock,
       d.images AS images, d.videos AS videos, d.variants AS variants, d.attributes AS attributes,
       d.relatedProductIds AS related
FROM parsed
WHERE d.id != ''
