SELECT 'branches' AS entity, column_name, value
FROM raw_branches UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'customers', column_name, value
FROM raw_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'accounts', column_name, value
FROM raw_accounts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'transactions', column_name, value
FROM raw_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no, extract_date))))
UNION ALL
SELECT 'loans', column_name, value
FROM raw_loans UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
UNION ALL
SELECT 'complaints', column_name, value
FROM raw_complaints UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
