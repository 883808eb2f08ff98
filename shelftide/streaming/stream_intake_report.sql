WITH judged AS (
    SELECT topic, msg_offset, published_at, decodes, max(published_at) OVER (
        PARTITION BY topic ORDER BY msg_offset ROWS UNBOUNDED PRECEDING
    ) AS latest
    FROM {{checked_messages}}
)
SELECT topic, date_trunc('hour', published_at) AS hour_start, sum(copies)::BIGINT AS rows_read,
       sum(copies - 1)::BIGINT AS redelivered, count(*) FILTER (NOT decodes) AS refused,
       count(*) FILTER (decodes AND latest > published_at) AS late,
       count(*) FILTER (decodes AND latest = published_at) AS on_time,
       max(epoch_us(latest) - epoch_us(published_at)) FILTER (decodes AND latest > published_at) / 1e6
           AS max_delay_seconds
FROM judged
JOIN (SELECT topic, msg_offset, count(*) AS copies FROM topic_messages GROUP BY ALL) USING (topic, msg_offset)
GROUP BY ALL
