SELECT count(DISTINCT CustomerKey) FILTER (@upper(account_status) = 'ACTIVE') AS active_customers
FROM dim_account
