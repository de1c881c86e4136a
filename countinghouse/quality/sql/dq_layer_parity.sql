WITH destinations (entity, table_name) AS (
    VALUES ('customers', 'dim_customer'), ('accounts', 'dim_account'), ('transactions', 'fact_transactions'),
        ('loans', 'fact_loans'), ('complaints', 'fact_complaints'), ('branches', 'dim_branch')
)
SELECT entity, rows_read AS bronze_rows, rows_loaded AS silver_rows, row_count AS gold_rows
FROM destinations JOIN load_silver USING (entity) JOIN load_gold USING (table_name)
