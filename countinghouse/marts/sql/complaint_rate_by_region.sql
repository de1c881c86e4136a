WITH complained AS (
    SELECT min(region) AS region, count(*) AS complaint_count
    FROM fact_complaints JOIN dim_branch USING (BranchKey)
    GROUP BY @upper(region)
)
SELECT complained.region, complaint_count, count(DISTINCT CustomerKey) AS customer_count,
    complaint_count / nullif(customer_count, 0) AS complaints_per_customer
FROM complained JOIN located_accounts account ON @upper(account.region) = @upper(complained.region)
GROUP BY complained.region, complaint_count
ORDER BY complaints_per_customer DESC
