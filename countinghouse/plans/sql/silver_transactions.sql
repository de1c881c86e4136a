SELECT * EXCLUDE (extract_date, row_no, occurrence)
FROM delivered_transactions
WHERE occurrence = 1
