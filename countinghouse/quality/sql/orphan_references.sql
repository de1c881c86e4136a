WITH links (child_entity, parent_entity, child_id, parent_id) AS (
    SELECT 'accounts', 'customers', account_id, customer_id FROM silver_accounts
    UNION ALL SELECT 'accounts', 'branches', account_id, branch_id FROM silver_accounts
    UNION ALL SELECT 'transactions', 'accounts', transaction_id, account_id FROM silver_transactions
    UNION ALL SELECT 'loans', 'customers', loan_id, customer_id FROM silver_loans
    UNION ALL SELECT 'complaints', 'customers', complaint_id, customer_id FROM silver_complaints
    UNION ALL SELECT 'complaints', 'branches', complaint_id, branch_id FROM silver_complaints
)
SELECT *, if(parent_id <> '', 'unknown', 'missing') AS reason
FROM links ANTI JOIN raw_records ON entity = parent_entity AND id = @upper(parent_id)
