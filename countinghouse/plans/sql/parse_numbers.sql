SELECT row_no, @money(loan_amount) AS loan_amount, @rate(interest_rate) AS interest_rate
FROM raw_loans
