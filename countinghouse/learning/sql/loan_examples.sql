SELECT loan_id, right(loan_id, 1) IN ('0', '5') AS is_test,
    CASE @upper(loan.loan_status) WHEN 'DEFAULTED' THEN true WHEN 'PAID OFF' THEN false END AS defaulted,
    loan.loan_type, terms.interest_rate, loan_amount, annual_income, employment_status
FROM silver_loans loan
JOIN dim_loan terms USING (loan_id)
LEFT JOIN dim_customer borrower ON @upper(borrower.customer_id) = @upper(loan.customer_id)
