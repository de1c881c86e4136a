SELECT account_id, account.customer_id, current_balance, max(day) AS last_transaction_date,
    ((SELECT latest FROM churn_cutoff) - max(day))::INTEGER AS days_inactive
FROM silver_accounts account LEFT JOIN calendar_transactions USING (account_id)
WHERE @upper(account_status) = 'ACTIVE'
GROUP BY account_id, account.customer_id, current_balance
HAVING max(day) IS NULL OR max(day) < (SELECT cutoff FROM churn_cutoff)
