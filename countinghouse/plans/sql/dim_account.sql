SELECT @surrogate_key(account_id) AS AccountKey, account_id, CustomerKey, account_type, BranchKey, account_status,
    open_date, owner.customer_id, branch.branch_id
FROM silver_accounts account
LEFT JOIN dim_customer owner ON @upper(owner.customer_id) = @upper(account.customer_id)
LEFT JOIN dim_branch branch ON @upper(branch.branch_id) = @upper(account.branch_id)
