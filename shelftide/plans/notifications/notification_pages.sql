WITH requests AS (
    SELECT request_id, user_id, route = 'list_unread' AS unread_only, page_size,
           if(route = 'list_unread', row_offset, (page_no - 1)::BIGINT * page_size) AS skipped
    FROM {{paged_requests}}
    WHERE route IN ('list_notifications', 'list_unread') AND user_id IS NOT NULL
)
SELECT r.*, count(n.id) AS total,
       list_slice(coalesce(list(n.id ORDER BY delivered_at DESC, n.id DESC) FILTER (n.id IS NOT NULL), []),
                  skipped + 1, skipped + page_size) AS notification_ids
FROM requests r
LEFT JOIN notifications n ON n.user_id = r.user_id AND n.deleted_at IS NULL AND (NOT unread_only OR NOT n.is_read)
GROUP BY request_id, r.user_id, unread_only, page_size, skipped
