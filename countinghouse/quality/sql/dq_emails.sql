SELECT count(*) AS total_customers, sum((email IS NULL)::INTEGER)::BIGINT AS missing_email_count,
    sum((NOT is_email_valid)::INTEGER)::BIGINT AS invalid_email_count
FROM silver_customers
