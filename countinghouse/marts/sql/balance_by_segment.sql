SELECT min(employment_status) AS employment_status, count(*) AS total_accounts, sum(current_balance) AS total_balance
FROM located_accounts JOIN dim_customer USING (CustomerKey)
GROUP BY @upper(employment_status)
ORDER BY total_balance DESC
