WITH RECURSIVE docs AS {{product_documents}},
links AS (SELECT DISTINCT * FROM (SELECT product AS a, unnest(related) AS b FROM docs) WHERE b NOT IN ('', a)),
nodes AS (
    SELECT node, count(*) OVER () AS n, (SELECT count(*) FROM links WHERE a = node) AS out_links,
           (SELECT count(*) FROM links WHERE b = node) AS in_links
    FROM (SELECT product AS node FROM docs UNION SELECT b FROM links)
),
ranks AS (
    SELECT 0 AS step, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT r.step + 1, r.node, r.n, r.out_links, r.in_links,
           0.15::DOUBLE / r.n + 0.85::DOUBLE * coalesce(passed.score, 0)
               + 0.85::DOUBLE / r.n * sum(if(r.out_links = 0, r.score, 0)) OVER ()
    FROM ranks r
    LEFT JOIN (SELECT b, sum(score / out_links) AS score FROM ranks JOIN links ON a = node GROUP BY b) passed
        ON b = r.node
    WHERE r.step < 20
)
SELECT node AS external_id, in_links, score FROM ranks WHERE step = 20
