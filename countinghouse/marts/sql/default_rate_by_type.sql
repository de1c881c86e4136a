SELECT * EXCLUDE (avg_loan_amount, avg_interest_rate, active_count, paid_off_count)
FROM loan_performance
ORDER BY default_rate DESC
