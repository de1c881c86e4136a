SELECT * EXCLUDE (occurrence), (extract_date - transaction_date)::INTEGER AS delivery_days
FROM delivered_transactions
WHERE occurrence = 1
