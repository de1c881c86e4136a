WITH dates (entity, column_name, text) AS (
    SELECT 'branches', 'opening_date', opening_date FROM raw_branches
    UNION ALL SELECT 'customers', 'date_of_birth', date_of_birth FROM raw_customers
    UNION ALL SELECT 'customers', 'customer_since', customer_since FROM raw_customers
    UNION ALL SELECT 'accounts', 'open_date', open_date FROM raw_accounts
    UNION ALL SELECT 'transactions', 'transaction_date', transaction_date FROM raw_transactions
    UNION ALL SELECT 'loans', 'loan_start_date', loan_start_date FROM raw_loans
    UNION ALL SELECT 'loans', 'loan_end_date', loan_end_date FROM raw_loans
    UNION ALL SELECT 'complaints', 'complaint_date', complaint_date FROM raw_complaints
), readings AS (
    SELECT *, @date(text) AS day_first,
        CASE WHEN regexp_full_match(@trim(text), '\d\d?-\d\d?-\d{4}') AND text NOT LIKE '%0000%'
            THEN try_strptime(@trim(text), '%m-%d-%Y')::DATE END AS month_first
    FROM dates
)
SELECT entity, column_name,
    CASE WHEN @id(text) IS NULL THEN 'missing'
        WHEN day_first <> month_first THEN 'ambiguous'
        WHEN day_first IS NULL AND month_first IS NOT NULL THEN 'month_first'
        WHEN day_first IS NULL THEN 'unreadable'
        ELSE 'clear' END AS outcome,
    count(*) AS row_count
FROM readings
GROUP BY ALL
