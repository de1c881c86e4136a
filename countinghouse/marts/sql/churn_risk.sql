SELECT CustomerKey, customer_id, first_name, last_name, max(day) AS last_transaction_date
FROM calendar_transactions JOIN dim_customer USING (CustomerKey, customer_id)
GROUP BY CustomerKey, customer_id, first_name, last_name
HAVING max(day) < (SELECT cutoff FROM churn_cutoff)
ORDER BY last_transaction_date
