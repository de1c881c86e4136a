WITH assertions (name, violations) AS (
    SELECT 'assert_unique_customers', count(*) FROM duplicate_keys WHERE entity = 'customers'
    UNION ALL
    SELECT 'assert_unique_accounts', count(*) FROM duplicate_keys WHERE entity = 'accounts'
    UNION ALL
    SELECT 'assert_unique_transactions', count(*) FROM duplicate_keys WHERE entity = 'transactions'
    UNION ALL
    SELECT 'assert_account_customers', count(@id(child.customer_id))
    FROM raw_accounts child ANTI JOIN raw_customers parent ON @id(child.customer_id) = @id(parent.customer_id)
    UNION ALL
    SELECT 'assert_transaction_accounts', count(@id(child.account_id))
    FROM raw_transactions child ANTI JOIN raw_accounts parent ON @id(child.account_id) = @id(parent.account_id)
    UNION ALL
    SELECT 'assert_complaint_branches', count(@id(child.branch_id))
    FROM raw_complaints child ANTI JOIN raw_branches parent ON @id(child.branch_id) = @id(parent.branch_id)
    UNION ALL
    SELECT 'assert_rate_bounds', count(*) FROM parse_numbers WHERE interest_rate < 0 OR interest_rate > 100
    UNION ALL
    SELECT 'assert_resolution_days', count(*) FROM raw_complaints WHERE @integer(resolution_days) < 0
)
SELECT *, violations = 0 AS passed FROM assertions
