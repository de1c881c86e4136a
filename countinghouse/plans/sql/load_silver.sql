WITH loaded (entity, rows_loaded, rows_flagged, rows_missing_date) AS (
    SELECT 'branches', count(*), 0, count(*) - count(opening_date) FROM silver_branches
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (NOT is_email_valid),
        count(*) FILTER (date_of_birth IS NULL OR customer_since IS NULL)
    FROM silver_customers
    UNION ALL
    SELECT 'accounts', count(*), 0, count(*) - count(open_date) FROM silver_accounts
    UNION ALL
    SELECT 'transactions', count(*), count(*) FILTER (NOT is_valid_account), count(*) - count(transaction_date)
    FROM silver_transactions
    UNION ALL
    SELECT 'loans', count(*), count(*) FILTER (NOT is_interest_rate_valid),
        count(*) FILTER (loan_start_date IS NULL OR loan_end_date IS NULL)
    FROM silver_loans
    UNION ALL
    SELECT 'complaints', count(*), count(*) FILTER (NOT is_resolution_days_valid), count(*) - count(complaint_date)
    FROM silver_complaints
)
SELECT entity, count(row_no) AS rows_read, count(row_no) - count(id) AS rows_rejected,
    count(id) - rows_loaded AS duplicates_removed, rows_loaded, rows_flagged, rows_missing_date
FROM loaded LEFT JOIN raw_records USING (entity)
GROUP BY entity, rows_loaded, rows_flagged, rows_missing_date
