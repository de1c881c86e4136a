SELECT @surrogate_key(loan_id) AS LoanKey, loan_id, loan_type, loan_status,
    if(is_interest_rate_valid, interest_rate, NULL) AS interest_rate, loan_start_date, loan_end_date
FROM silver_loans
