SELECT count(*) FILTER (NOT is_resolution_days_valid) AS negative_resolution_days_count
FROM silver_complaints
