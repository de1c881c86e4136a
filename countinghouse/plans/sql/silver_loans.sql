SELECT @trim(loan_id) AS loan_id, @trim(customer_id) AS customer_id, @proper(loan_type) AS loan_type,
    @money(loan_amount) AS loan_amount, @rate(interest_rate) AS interest_rate,
    coalesce(@rate(raw.interest_rate) BETWEEN 0 AND 100, false) AS is_interest_rate_valid,
    @date(loan_start_date) AS loan_start_date, @date(loan_end_date) AS loan_end_date,
    @trim(loan_status) AS loan_status
FROM raw_loans raw
WHERE @id(raw.loan_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @id(raw.loan_id) ORDER BY row_no) = 1
