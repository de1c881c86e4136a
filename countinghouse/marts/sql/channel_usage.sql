SELECT min(TransactionChannel) AS TransactionChannel, count(*) AS transaction_count, sum(Amount) AS total_amount
FROM fact_transactions
GROUP BY @upper(TransactionChannel)
ORDER BY transaction_count DESC
