SELECT min(loan_type) AS loan_type, count(*) AS total_loans,
    sum(LoanAmount)::DOUBLE / count(LoanAmount) AS avg_loan_amount,
    sum(interest_rate)::DOUBLE / count(interest_rate) AS avg_interest_rate,
    count(*) FILTER (@upper(loan_status) = 'ACTIVE') AS active_count,
    count(*) FILTER (@upper(loan_status) = 'PAID OFF') AS paid_off_count,
    count(*) FILTER (@upper(loan_status) = 'DEFAULTED') AS defaulted_count,
    defaulted_count / total_loans AS default_rate
FROM fact_loans JOIN dim_loan USING (LoanKey)
GROUP BY @upper(loan_type)
