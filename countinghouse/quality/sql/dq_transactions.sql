SELECT count(*) AS total_transactions, sum((NOT is_valid_account)::INTEGER)::BIGINT AS invalid_account_ref_count,
    sum((transaction_date IS NULL)::INTEGER)::BIGINT AS unparseable_date_count,
    sum((amount IS NULL)::INTEGER)::BIGINT AS non_numeric_amount_count
FROM silver_transactions
