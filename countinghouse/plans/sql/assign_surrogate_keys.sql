SELECT id AS transaction_id, row_number() OVER (ORDER BY id) AS surrogate_key
FROM (SELECT DISTINCT @id(transaction_id) AS id FROM raw_transactions)
WHERE id IS NOT NULL
