WITH fetches AS (
    SELECT *, (http_status = 200 AND decodes AND (kind != 'product' OR json_extract_string(content, '$.id') != ''))
              IS TRUE AS is_usable
    FROM {{checked_responses}}
    WHERE target_id IS NOT NULL AND kind IN ('product', 'listing', 'categories')
)
SELECT kind, target_id, count(*) AS failures, last(http_status ORDER BY fetched_at, fetch_id) AS last_status,
       max(fetched_at) AS last_tried_at, count(*) FILTER (http_status = 404) >= 3 AS is_gone,
       max(fetched_at) + to_minutes(least(5 * 2 ** (count(*) - 1), 1440)::INT) AS next_try_at
FROM fetches r
WHERE NOT EXISTS (
    SELECT 1 FROM fetches ok
    WHERE ok.is_usable AND ok.kind = r.kind AND ok.target_id = r.target_id
      AND (ok.fetched_at, ok.fetch_id) >= (r.fetched_at, r.fetch_id)
)
GROUP BY kind, target_id
