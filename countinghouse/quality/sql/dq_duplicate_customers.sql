SELECT count(*) - count(DISTINCT id) AS duplicate_customer_rows
FROM raw_records
WHERE entity = 'customers'
