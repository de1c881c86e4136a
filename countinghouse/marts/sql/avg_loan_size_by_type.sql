SELECT loan_type, avg_loan_amount
FROM loan_performance
ORDER BY avg_loan_amount DESC
