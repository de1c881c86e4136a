SELECT date_trunc('month', extract_date)::DATE AS extract_month,
    CASE WHEN occurrence IS NULL THEN 'no_id'
        WHEN occurrence > 1 THEN 'duplicate'
        WHEN NOT is_valid_account THEN 'no_account'
        WHEN transaction_date IS NULL THEN 'no_date'
        ELSE 'loaded' END AS outcome,
    count(*) AS row_count, count(*) - count(amount) AS null_amount_count, coalesce(sum(amount), 0) AS total_amount
FROM delivered_transactions
GROUP BY ALL
