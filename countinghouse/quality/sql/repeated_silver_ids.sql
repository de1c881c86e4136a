SELECT 'customers' AS entity FROM silver_customers GROUP BY @upper(customer_id) HAVING count(*) > 1
UNION ALL
SELECT 'accounts' FROM silver_accounts GROUP BY @upper(account_id) HAVING count(*) > 1
UNION ALL
SELECT 'transactions' FROM silver_transactions GROUP BY @upper(transaction_id) HAVING count(*) > 1
