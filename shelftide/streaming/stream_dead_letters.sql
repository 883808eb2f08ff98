SELECT topic, msg_offset,
       CASE WHEN topic NOT IN ('product-updates', 'product-priorities', 'user-notifications') THEN 'unknown_topic'
            WHEN coalesce(payload, '') = '' THEN 'empty' ELSE 'malformed' END AS reason,
       msg_key, payload, published_at
FROM {{checked_messages}}
WHERE NOT decodes
