SELECT d.id AS history_id, d.variant_id, d.change_percent,
       coalesce(-sum(change_quantity) FILTER (s.created_at <= d.created_at), 0)::BIGINT AS units_before,
       coalesce(-sum(change_quantity) FILTER (s.created_at > d.created_at), 0)::BIGINT AS units_after
FROM price_histories d
LEFT JOIN stock_histories s ON s.variant_id = d.variant_id AND s.deleted_at IS NULL AND s.change_quantity < 0
    AND s.created_at > d.created_at - INTERVAL 24 HOURS AND s.created_at <= d.created_at + INTERVAL 24 HOURS
WHERE d.deleted_at IS NULL AND d.change_percent <= -10
GROUP BY ALL
