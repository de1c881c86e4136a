SELECT @trim(transaction_id) AS transaction_id, @trim(account_id) AS account_id,
    @date(transaction_date) AS transaction_date,
    coalesce(
        MAP {'WDRL': 'Withdrawal', 'DEP': 'Deposit', 'DBT': 'Debit', 'CR': 'Credit', 'TRF': 'Transfer'}
            [@id(transaction_type)],
        @proper(transaction_type)
    ) AS transaction_type,
    @money(amount) AS amount, @trim(merchant_name) AS merchant_name,
    @trim(transaction_channel) AS transaction_channel,
    EXISTS (FROM silver_accounts known WHERE @upper(known.account_id) = @id(raw.account_id)) AS is_valid_account,
    extract_date, row_no,
    CASE WHEN @id(raw.transaction_id) IS NOT NULL
        THEN row_number() OVER (PARTITION BY @id(raw.transaction_id) ORDER BY row_no) END AS occurrence
FROM raw_transactions raw
