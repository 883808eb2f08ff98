WITH RECURSIVE matches AS (SELECT * FROM {{document_inspections}} WHERE change_percent <= -10),
fired AS (
    SELECT product_id, min(turn) AS turn, min(fetched_at) AS fetched_at FROM matches GROUP BY ALL
    UNION ALL
    SELECT product_id, min(m.turn), min(m.fetched_at)
    FROM fired f JOIN matches m USING (product_id)
    WHERE m.fetched_at > f.fetched_at + INTERVAL 24 HOURS
    GROUP BY ALL
)
SELECT fetch_id, recency, user_id, product_id, message, fetched_at AS delivered_at
FROM matches SEMI JOIN fired USING (turn) JOIN {{followers}} USING (product_id)
