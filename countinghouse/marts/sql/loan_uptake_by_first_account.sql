WITH homes AS (
    SELECT DISTINCT ON (CustomerKey) CustomerKey, region
    FROM located_accounts
    WHERE BranchKey IS NOT NULL
    ORDER BY @upper(account_id)
)
SELECT min(region) AS region, count(*) AS loan_count, sum(LoanAmount) AS total_loan_amount
FROM fact_loans JOIN homes USING (CustomerKey)
GROUP BY @upper(region)
ORDER BY loan_count DESC
