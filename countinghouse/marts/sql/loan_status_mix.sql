SELECT min(loan_status) AS loan_status, count(*) AS loan_count,
    count(*) / (SELECT count(*) FROM silver_loans) AS pct_of_total
FROM silver_loans
GROUP BY @upper(loan_status)
