WITH terms AS (
    SELECT @upper(loan_type) AS loan_type, date_trunc('month', loan_start_date) AS start,
        datediff('month', loan_start_date, loan_end_date) AS term, interest_rate::DOUBLE / 1200 AS rate,
        LoanAmount::DOUBLE AS amount, LoanKey
    FROM fact_loans JOIN dim_loan USING (LoanKey)
    WHERE LoanAmount > 0 AND rate IS NOT NULL AND term > 0
), months AS (
    SELECT *, unnest(generate_series(1, term)) AS remaining FROM terms
), discounted AS (
    -- A balance is the present value of the instalments that remain.
    SELECT *, sum(pow(1 + rate, -remaining)) OVER (PARTITION BY LoanKey ORDER BY remaining) AS worth,
        amount / sum(pow(1 + rate, -remaining)) OVER (PARTITION BY LoanKey) AS instalment
    FROM months
)
SELECT (start + to_months((term - remaining + 1)::INTEGER))::DATE AS month_start, loan_type, count(*) AS loan_count,
    sum(instalment * worth) AS opening_balance, sum(instalment) AS instalments_due,
    sum(instalment * worth * rate) AS interest_due
FROM discounted
GROUP BY ALL
