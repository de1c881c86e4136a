SELECT row_number() OVER (ORDER BY left(md5(@upper(transaction_id)), 4), @upper(transaction_id)) AS TransactionKey,
    transaction_id, CustomerKey, AccountKey, @date_key(transaction_date) AS DateKey, amount AS Amount,
    transaction_type AS TransactionType, merchant_name AS MerchantName, transaction_channel AS TransactionChannel,
    account.account_id, customer_id
FROM silver_transactions posting
JOIN dim_account account ON @upper(account.account_id) = @upper(posting.account_id)
WHERE transaction_date IS NOT NULL
