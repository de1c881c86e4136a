SELECT row_no, transaction_date AS raw_text, @date(transaction_date) AS parsed_date
FROM raw_transactions
