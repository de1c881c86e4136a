SELECT @trim(account_id) AS account_id, @trim(customer_id) AS customer_id, @trim(account_type) AS account_type,
    @trim(branch_id) AS branch_id, @date(open_date) AS open_date, @trim(account_status) AS account_status,
    @money(current_balance) AS current_balance
FROM raw_accounts raw
WHERE @id(raw.account_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @id(raw.account_id) ORDER BY row_no) = 1
