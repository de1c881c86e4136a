WITH declared (entity, widths) AS (
    VALUES ('branches', [20, 100, 50, 50, 20]),
        ('customers', [20, 50, 50, 20, 20, 100, 20, 200, 50, 20, 20, 50, 20]),
        ('accounts', [20, 20, 50, 20, 20, 20, 20]),
        ('transactions', [20, 20, 20, 20, 20, 100, 30]),
        ('loans', [20, 20, 50, 20, 20, 20, 20, 20]),
        ('complaints', [20, 20, 20, 50, 20, 10, 20])
), offered (layer, entity, texts) AS (
    SELECT 'bronze', 'branches', [*COLUMNS(* EXCLUDE (row_no))] FROM raw_branches
    UNION ALL SELECT 'bronze', 'customers', [*COLUMNS(* EXCLUDE (row_no))] FROM raw_customers
    UNION ALL SELECT 'bronze', 'accounts', [*COLUMNS(* EXCLUDE (row_no))] FROM raw_accounts
    UNION ALL SELECT 'bronze', 'transactions', [*COLUMNS(* EXCLUDE (row_no, extract_date))] FROM raw_transactions
    UNION ALL SELECT 'bronze', 'loans', [*COLUMNS(* EXCLUDE (row_no))] FROM raw_loans
    UNION ALL SELECT 'bronze', 'complaints', [*COLUMNS(* EXCLUDE (row_no))] FROM raw_complaints
    UNION ALL
    SELECT 'silver', 'branches', [branch_id, branch_name, city, region] FROM silver_branches
    UNION ALL
    SELECT 'silver', 'customers', [
        customer_id, first_name, last_name, gender, NULL, email, phone_number, address, city, postcode, NULL,
        employment_status
    ] FROM silver_customers
    UNION ALL
    SELECT 'silver', 'accounts', [account_id, customer_id, account_type, branch_id, NULL, account_status]
    FROM silver_accounts
    UNION ALL
    SELECT 'silver', 'transactions',
        [transaction_id, account_id, NULL, transaction_type, NULL, merchant_name, transaction_channel]
    FROM silver_transactions
    UNION ALL
    SELECT 'silver', 'loans', [loan_id, customer_id, loan_type, NULL, NULL, NULL, NULL, loan_status] FROM silver_loans
    UNION ALL
    SELECT 'silver', 'complaints',
        [complaint_id, customer_id, NULL, complaint_category, complaint_status, NULL, branch_id]
    FROM silver_complaints
), judged AS (
    SELECT layer, entity, texts, texts[1] AS record_id,
        list_bool_or([length(text) > widths[place] FOR text, place IN texts]) AS too_wide
    FROM (SELECT unnest(['bronze', 'silver']) AS layer, * FROM declared) LEFT JOIN offered USING (layer, entity)
)
SELECT layer, entity, count(texts) AS row_count, count(texts) - count(@id(record_id)) AS null_key_rows,
    count(@id(record_id)) - count(DISTINCT @id(record_id)) AS repeated_key_rows,
    count(*) FILTER (too_wide) AS overwide_rows, null_key_rows + repeated_key_rows + overwide_rows = 0 AS accepted
FROM judged
GROUP BY layer, entity
