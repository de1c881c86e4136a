WITH figures (table_name, row_count, without_customer, without_branch, outside_calendar, measure_total) AS (
    SELECT 'dim_date', DATE '2036-01-01' - DATE '2000-01-01' + 1, NULL, NULL, NULL, NULL
    UNION ALL
    SELECT 'dim_customer', count(*), 0, NULL, NULL, NULL FROM dim_customer
    UNION ALL
    SELECT 'dim_branch', count(*), NULL, 0, NULL, NULL FROM dim_branch
    UNION ALL
    SELECT 'dim_account', count(*), count(*) - count(CustomerKey), count(*) - count(BranchKey), NULL, NULL
    FROM dim_account
    UNION ALL
    SELECT 'dim_loan', count(*), NULL, NULL, NULL, NULL FROM dim_loan
    UNION ALL
    SELECT 'fact_transactions', count(*), count(*) - count(CustomerKey), NULL,
        count(*) FILTER (DateKey NOT BETWEEN 20000101 AND 20360101), coalesce(sum(Amount), 0)
    FROM fact_transactions
    UNION ALL
    SELECT 'fact_loans', count(*), count(*) - count(CustomerKey), NULL,
        count(*) FILTER (DateKey NOT BETWEEN 20000101 AND 20360101), coalesce(sum(LoanAmount), 0)
    FROM fact_loans
    UNION ALL
    SELECT 'fact_complaints', count(*), count(*) - count(CustomerKey), count(*) - count(BranchKey),
        count(*) FILTER (DateKey NOT BETWEEN 20000101 AND 20360101), coalesce(sum(ResolutionDays::DECIMAL(18, 2)), 0)
    FROM fact_complaints
)
SELECT * FROM figures
