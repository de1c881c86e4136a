SELECT sum(LoanAmount)::DOUBLE / count(LoanAmount) AS overall_avg_loan_size
FROM fact_loans
