SELECT 'branches' AS entity, @id(branch_id) AS id, row_no, [branch_name, city, region, opening_date] AS others
FROM raw_branches
UNION ALL
SELECT 'customers', @id(customer_id), row_no,
    [first_name, last_name, gender, date_of_birth, email, phone_number, address, city, postcode, customer_since,
        employment_status, annual_income]
FROM raw_customers
UNION ALL
SELECT 'accounts', @id(account_id), row_no,
    [customer_id, account_type, branch_id, open_date, account_status, current_balance]
FROM raw_accounts
UNION ALL
SELECT 'transactions', @id(transaction_id), row_no,
    [account_id, transaction_date, transaction_type, amount, merchant_name, transaction_channel]
FROM raw_transactions
UNION ALL
SELECT 'loans', @id(loan_id), row_no,
    [customer_id, loan_type, loan_amount, interest_rate, loan_start_date, loan_end_date, loan_status]
FROM raw_loans
UNION ALL
SELECT 'complaints', @id(complaint_id), row_no,
    [customer_id, complaint_date, complaint_category, complaint_status, resolution_days, branch_id]
FROM raw_complaints
