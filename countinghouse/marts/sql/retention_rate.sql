SELECT count(*) / (SELECT nullif(count(*), 0) FROM dim_customer) AS retention_rate,
    count(DISTINCT CustomerKey) / (SELECT nullif(count(*), 0) FROM dim_customer) AS corrected_retention_rate
FROM dim_account JOIN dim_customer USING (CustomerKey)
WHERE @upper(account_status) = 'ACTIVE' AND customer_since <= DATE '2025-01-01'
