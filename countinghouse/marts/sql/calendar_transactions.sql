SELECT *, strptime(DateKey::VARCHAR, '%Y%m%d')::DATE AS day, date_trunc('month', day)::DATE AS month_start
FROM (SELECT * FROM fact_transactions WHERE DateKey BETWEEN 20000101 AND 20360101)
