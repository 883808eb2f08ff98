WITH own AS (SELECT * FROM {{attribute_mentions}} WHERE variant IS NULL),
names AS (
    SELECT attribute_id, last(attribute_name ORDER BY fetched_at, fetch_id, position) AS name FROM own GROUP BY ALL
)
SELECT product AS product_external_id, attribute_id, names.name AS attribute_name,
       list(DISTINCT attribute_value ORDER BY attribute_value) AS attribute_values
FROM own JOIN names USING (attribute_id)
GROUP BY ALL
