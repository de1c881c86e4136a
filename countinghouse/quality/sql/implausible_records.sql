WITH checked (entity, record_id, findings) AS (
    SELECT 'customers', customer_id, [
        if(date_of_birth > DATE '2026-01-01', 'born_in_future', NULL),
        if(customer_since < date_of_birth, 'joined_before_birth', NULL),
        if(annual_income < 0, 'negative_income', NULL)
    ] FROM silver_customers
    UNION ALL
    SELECT 'accounts', account_id, [
        if(open_date > DATE '2026-01-01', 'opened_in_future', NULL),
        if(@upper(account_status) = 'CLOSED' AND current_balance <> 0, 'closed_with_balance', NULL)
    ] FROM silver_accounts
    UNION ALL
    SELECT 'transactions', transaction_id, [
        if(transaction_date > DATE '2026-01-01', 'dated_in_future', NULL),
        if(transaction_date < open_date, 'before_account_opened', NULL)
    ] FROM silver_transactions posting
    LEFT JOIN silver_accounts account ON @upper(account.account_id) = @upper(posting.account_id)
    UNION ALL
    SELECT 'loans', loan_id, [
        if(loan_end_date < loan_start_date, 'ends_before_start', NULL),
        if(loan_amount <= 0, 'nothing_lent', NULL)
    ] FROM silver_loans
    UNION ALL
    SELECT 'complaints', complaint_id, [
        if(complaint_date > DATE '2026-01-01', 'dated_in_future', NULL),
        if(@upper(complaint_status) = 'OPEN' AND resolution_days >= 0, 'open_with_resolution_time', NULL)
    ] FROM silver_complaints
)
SELECT entity, record_id, unnest(list_distinct(findings)) AS finding FROM checked
