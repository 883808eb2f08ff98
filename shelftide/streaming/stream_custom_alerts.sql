-- The stream ends with what a replay of the whole log gives.
SELECT * FROM {{custom_threshold_alerts}}
