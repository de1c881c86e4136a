SELECT @upper(TransactionType) AS transaction_type, @upper(TransactionChannel) AS channel,
    list(Amount ORDER BY Amount) AS amounts
FROM fact_transactions
WHERE Amount IS NOT NULL
GROUP BY ALL
