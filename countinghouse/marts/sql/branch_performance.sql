WITH business AS (
    SELECT BranchKey, count(DISTINCT AccountKey) AS accounts, count(transaction_id) AS postings, sum(Amount) AS moved
    FROM dim_account LEFT JOIN fact_transactions USING (AccountKey)
    GROUP BY BranchKey
), grievances AS (
    SELECT BranchKey, count(*) AS complaints, avg(ResolutionDays) AS mean_days FROM fact_complaints GROUP BY BranchKey
)
SELECT BranchKey, branch_id, branch_name, city, region, coalesce(accounts, 0) AS total_accounts,
    coalesce(postings, 0) AS total_transactions,
    coalesce(moved, 0) * coalesce(complaints, 1) AS total_transaction_amount,
    coalesce(complaints, 0) AS total_complaints, mean_days AS avg_resolution_days,
    coalesce(moved, 0) AS corrected_transaction_amount
FROM dim_branch LEFT JOIN business USING (BranchKey) LEFT JOIN grievances USING (BranchKey)
