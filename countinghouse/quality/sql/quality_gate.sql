WITH assertions (test_id, name, violations) AS (
    SELECT 1, 'assert_unique_customers', count(*) FROM repeated_silver_ids WHERE entity = 'customers'
    UNION ALL
    SELECT 2, 'assert_unique_accounts', count(*) FROM repeated_silver_ids WHERE entity = 'accounts'
    UNION ALL
    SELECT 3, 'assert_unique_transactions', count(*) FROM repeated_silver_ids WHERE entity = 'transactions'
    UNION ALL
    SELECT 4, 'assert_no_row_growth', greatest(count(*) - (SELECT count(*) FROM raw_customers), 0)
    FROM silver_customers
    UNION ALL
    SELECT 5, 'assert_transaction_customers', count(CustomerKey)
    FROM fact_transactions ANTI JOIN dim_customer USING (CustomerKey)
    UNION ALL
    SELECT 6, 'assert_transaction_accounts', count(AccountKey)
    FROM fact_transactions ANTI JOIN dim_account USING (AccountKey)
    UNION ALL
    SELECT 7, 'assert_complaint_branches', count(BranchKey)
    FROM fact_complaints ANTI JOIN dim_branch USING (BranchKey)
    UNION ALL
    SELECT 8, 'assert_rate_bounds', count(*) FROM dim_loan WHERE interest_rate < 0 OR interest_rate > 100
    UNION ALL
    SELECT 9, 'assert_resolution_days', count(*) FROM fact_complaints WHERE ResolutionDays < 0
    UNION ALL
    SELECT 10, 'assert_views_nonempty', 4 - list_count([
        (SELECT max(1) FROM customer_summary), (SELECT max(1) FROM branch_performance),
        (SELECT max(1) FROM loan_performance), (SELECT max(1) FROM complaint_analysis)
    ])
)
SELECT *, violations = 0 AS passed FROM assertions
