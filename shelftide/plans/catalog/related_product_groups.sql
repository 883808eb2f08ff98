WITH RECURSIVE docs AS {{product_documents}},
links AS (SELECT * FROM (SELECT product AS a, unnest(related) AS b FROM docs) WHERE b != ''),
neighbors AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(node, origin) AS (
    SELECT node, node FROM (SELECT product AS node FROM docs UNION SELECT b FROM links)
    UNION
    SELECT b, origin FROM reached JOIN neighbors ON a = node WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT node AS external_id, min(origin) AS group_id FROM reached GROUP BY node)
