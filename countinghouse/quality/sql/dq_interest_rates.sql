SELECT count(*) FILTER (NOT is_interest_rate_valid) AS invalid_interest_rate_count
FROM silver_loans
