SELECT branch_name, region, total_transactions, total_transaction_amount, corrected_transaction_amount
FROM branch_performance
ORDER BY total_transactions DESC
