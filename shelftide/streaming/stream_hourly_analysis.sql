-- Running totals give what a scan of the whole histories gives.
SELECT * FROM {{hourly_analysis_job}}
