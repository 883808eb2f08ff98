-- Each message once, and whether its payload decodes by the schema of its topic.
WITH messages AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS content
    FROM topic_messages
)
SELECT *, content IS NOT NULL AND CASE topic
    WHEN 'product-updates' THEN regexp_full_match(
        json_extract_string(content, '$.last_updated'), '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    ) IS NOT FALSE
    WHEN 'product-priorities' THEN list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(content, ['$.priority']))
    WHEN 'user-notifications' THEN
        list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(content, ['$.user_id', '$.product_id', '$.variant_id']))
        AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                         json_type(content, ['$.previous_price', '$.new_price', '$.discount_percent']))
    ELSE false END AS decodes
FROM messages
