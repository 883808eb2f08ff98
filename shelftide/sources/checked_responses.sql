-- Each response once, and whether its body decodes by the schema of its kind.
WITH expected(kind, path, types) AS (
    SELECT kind, unnest(paths), types
    FROM (VALUES
        ('product', ['$', '$.images[*]', '$.videos[*]', '$.variants[*]', '$.attributes[*]',
                     '$.variants[*].attributes[*]'], ['OBJECT']),
        ('product', ['$.images', '$.videos', '$.variants', '$.attributes', '$.relatedProductIds',
                     '$.variants[*].attributes'], ['ARRAY']),
        ('product', ['$.sellerRating', '$.positiveRatio', '$.rating', '$.variants[*].price',
                     '$.variants[*].originalPrice'], ['DOUBLE', 'BIGINT', 'UBIGINT']),
        ('product', ['$.ratingCount', '$.favoriteCount', '$.commentCount', '$.discountRate', '$.installmentCount',
                     '$.variants[*].discountRate', '$.variants[*].stockCount'], ['BIGINT', 'UBIGINT']),
        ('product', ['$.isInStock', '$.hasVideo', '$.images[*].isMain', '$.variants[*].isInStock'], ['BOOLEAN']),
        ('listing', ['$', '$.products[*]'], ['OBJECT']),
        ('listing', ['$.products'], ['ARRAY']),
        ('listing', ['$.totalCount'], ['BIGINT', 'UBIGINT']),
        ('categories', ['$', '$.categories[*]'], ['OBJECT']),
        ('categories', ['$.categories'], ['ARRAY']),
        ('categories', ['$.categories[*].id', '$.categories[*].parentId', '$.categories[*].displayOrder',
                        '$.categories[*].level'], ['BIGINT', 'UBIGINT'])
    ) AS rules(kind, paths, types)
),
responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS content
    FROM crawl_responses
),
mistyped AS (
    SELECT r.fetch_id
    FROM responses r, json_tree(r.content) node, expected e
    WHERE e.kind = r.kind AND e.path = regexp_replace(node.fullkey, '\[\d+\]', '[*]', 'g')
      AND node.type != 'NULL' AND NOT list_contains(e.types, node.type)
)
SELECT *, content IS NOT NULL AND fetch_id NOT IN (SELECT fetch_id FROM mistyped) AS decodes
FROM responses
