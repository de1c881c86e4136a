SELECT transaction_id, account.account_id, owner.customer_id, @date_key(transaction_date) AS DateKey,
    amount AS Amount,
    (
        SELECT min(extract_date) FROM raw_account_updates sent WHERE @id(sent.account_id) = @upper(account.account_id)
    ) AS account_arrived_on
FROM silver_transactions orphan
JOIN upsert_accounts account ON @upper(account.account_id) = @upper(orphan.account_id)
LEFT JOIN dim_customer owner ON @upper(owner.customer_id) = @upper(account.customer_id)
WHERE outcome = 'inserted' AND transaction_date IS NOT NULL AND NOT is_valid_account
