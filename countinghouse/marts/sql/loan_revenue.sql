SELECT min(loan_type) AS loan_type,
    sum(LoanAmount::DECIMAL(24, 2) * interest_rate * 0.01) AS estimated_annual_interest_revenue,
    count(*) AS loan_count
FROM fact_loans JOIN dim_loan USING (LoanKey)
WHERE interest_rate >= 0
GROUP BY @upper(loan_type)
ORDER BY estimated_annual_interest_revenue DESC
