SELECT master_id, count(*) AS record_count,
    any_value(member.first_name ORDER BY @upper(customer_id)) AS first_name,
    any_value(member.last_name ORDER BY @upper(customer_id)) AS last_name,
    any_value(email ORDER BY @upper(customer_id)) FILTER (is_email_valid) AS email,
    min(member.customer_since) AS customer_since, sum(total_accounts)::BIGINT AS total_accounts,
    sum(total_balance) AS total_balance, sum(total_transactions)::BIGINT AS total_transactions,
    sum(corrected_transaction_amount) AS corrected_transaction_amount, sum(total_loans)::BIGINT AS total_loans,
    sum(total_complaints)::BIGINT AS total_complaints
FROM customer_identity_groups
JOIN silver_customers member USING (customer_id)
JOIN customer_summary USING (customer_id)
GROUP BY master_id
