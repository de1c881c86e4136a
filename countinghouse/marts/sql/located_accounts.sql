SELECT account.*, region, current_balance
FROM dim_account account
JOIN silver_accounts USING (account_id)
LEFT JOIN dim_branch USING (BranchKey)
