SELECT @surrogate_key(loan_id) AS FactLoanKey, LoanKey, CustomerKey, @date_key(loan.loan_start_date) AS DateKey,
    loan_amount AS LoanAmount, loan_id, borrower.customer_id
FROM silver_loans loan
JOIN dim_loan USING (loan_id)
LEFT JOIN dim_customer borrower ON @upper(borrower.customer_id) = @upper(loan.customer_id)
WHERE loan.loan_start_date IS NOT NULL
