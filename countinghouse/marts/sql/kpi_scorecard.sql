SELECT (SELECT count(*) FROM dim_customer) AS total_customers,
    (SELECT * FROM active_customers) AS active_customers,
    (SELECT corrected_retention_rate FROM retention_rate) AS corrected_retention_rate,
    (SELECT sum(churned_count) / sum(customer_count) FROM complaints_vs_churn) AS churn_rate,
    (SELECT coalesce(sum(current_balance), 0) FROM silver_accounts) AS total_balance,
    (SELECT count(*) FROM fact_transactions) AS total_transactions,
    (SELECT coalesce(sum(Amount), 0) FROM fact_transactions) AS total_transaction_amount,
    (SELECT coalesce(sum(LoanAmount), 0) FROM fact_loans) AS total_loan_amount,
    (SELECT sum(defaulted_count) / sum(total_loans) FROM loan_performance) AS default_rate,
    (SELECT count(*) FROM fact_complaints WHERE @upper(ComplaintStatus) = 'OPEN') AS open_complaints,
    (SELECT * FROM avg_resolution_time) AS avg_resolution_days
