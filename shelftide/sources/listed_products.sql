-- Each product id of each good listing, once.
SELECT DISTINCT *
FROM (
    SELECT fetch_id, fetched_at, target_id, unnest(json_extract_string(content, '$.products[*].id')) AS external_id
    FROM {{checked_responses}}
    WHERE kind = 'listing' AND http_status = 200 AND decodes
)
WHERE external_id != ''
