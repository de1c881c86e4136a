SELECT *, NULL::DATE AS updated_on
FROM silver_accounts
UNION ALL
SELECT @trim(account_id), @trim(customer_id), @trim(account_type), @trim(branch_id), @date(open_date),
    @trim(account_status), @money(current_balance), extract_date
FROM raw_account_updates
WHERE @id(account_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @id(account_id), extract_date ORDER BY row_no) = 1
