SELECT v.id AS external_id, product AS product_external_id, coalesce(v.url, '') AS url, fetched_at AS last_seen_at
FROM (SELECT *, unnest(videos) AS v, generate_subscripts(videos, 1) AS position FROM {{product_documents}})
WHERE v.id != ''
QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY fetched_at DESC, fetch_id DESC, position DESC) = 1
