SELECT count(*) AS bronze_account_rows, count(DISTINCT id) AS silver_account_rows,
    bronze_account_rows - silver_account_rows AS rows_removed_as_duplicates
FROM raw_records
WHERE entity = 'accounts'
