WITH lists AS (
    SELECT fetch_id, fetched_at, json_extract(content, '$.categories[*]') AS items
    FROM {{checked_responses}}
    WHERE kind = 'categories' AND http_status = 200 AND decodes
),
listed AS (
    SELECT coalesce(json_extract_string(item, '$.id'), '0') AS external_id, item
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM lists)
    QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
)
SELECT c.external_id, c.id AS stored_id, 'kept' AS outcome, c.name, c.description,
       parent.external_id AS parent_external_id, c.level, c.is_active
FROM categories c LEFT JOIN categories parent ON parent.id = c.parent_id
WHERE c.deleted_at IS NOT NULL OR c.external_id NOT IN (SELECT external_id FROM listed)
UNION ALL
SELECT external_id, c.id, if(c.id IS NULL, 'inserted', 'updated'),
       coalesce(json_extract_string(item, '$.name'), ''), '',
       json_extract_string(item, '$.parentId'), coalesce(json_extract_string(item, '$.level')::INT, 0), true
FROM listed LEFT JOIN categories c USING (external_id)
WHERE c.deleted_at IS NULL
