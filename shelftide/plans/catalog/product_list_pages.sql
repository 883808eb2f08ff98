SELECT request_id, page_no, page_size, count(p.id) AS total,
       list_slice(coalesce(list(p.id ORDER BY p.id) FILTER (p.id IS NOT NULL), []),
                  (page_no - 1)::BIGINT * page_size + 1, page_no::BIGINT * page_size) AS product_ids
FROM (SELECT * FROM {{paged_requests}} WHERE route = 'list_products') r
LEFT JOIN products p ON p.deleted_at IS NULL
    AND (r.category_id IS NULL OR p.category_id = r.category_id)
    AND (coalesce(brand_param, '') = '' OR p.brand_external_id = brand_param)
    AND (coalesce(active_param, '') = '' OR p.is_active = (active_param = 'true'))
GROUP BY request_id, page_no, page_size
