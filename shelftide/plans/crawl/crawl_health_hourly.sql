SELECT date_trunc('hour', fetched_at) AS hour_start, kind, count(*) AS responses,
       sum(deliveries - 1)::BIGINT AS redelivered,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_errors,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (http_status = 200 AND NOT decodes) AS malformed,
       count(*) FILTER (http_status = 200 AND decodes) AS decoded
FROM {{checked_responses}}
JOIN (SELECT fetch_id, count(*) AS deliveries FROM crawl_responses GROUP BY ALL) USING (fetch_id)
WHERE kind IN ('product', 'listing', 'categories')
GROUP BY ALL
