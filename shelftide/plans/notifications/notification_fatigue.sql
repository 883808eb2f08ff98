SELECT (2 ** floor(log2(load + 0.5)))::BIGINT AS daily_load_from,
       count(DISTINCT (user_id, delivered_at::DATE)) AS user_days, count(*) AS notifications,
       avg((is_read IS TRUE)::INT) AS read_share, avg((message IS NOT NULL AND nth > 1)::INT) AS repeat_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id, delivered_at::DATE) AS load,
           row_number() OVER (PARTITION BY user_id, delivered_at::DATE, message) AS nth
    FROM notifications
    WHERE deleted_at IS NULL
)
GROUP BY ALL
