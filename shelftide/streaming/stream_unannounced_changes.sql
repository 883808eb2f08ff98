SELECT h.id AS history_id, product_id, change_percent, h.created_at
FROM price_histories h JOIN products p ON p.id = h.product_id
WHERE h.deleted_at IS NULL AND p.deleted_at IS NULL AND h.created_at >= TIMESTAMP '2025-06-17'
  AND NOT EXISTS (
      SELECT 1 FROM {{checked_messages}}
      WHERE topic = 'product-updates' AND decodes AND json_extract_string(content, '$.external_id') = p.external_id
        AND published_at BETWEEN h.created_at AND h.created_at + INTERVAL 60 SECONDS
  )
