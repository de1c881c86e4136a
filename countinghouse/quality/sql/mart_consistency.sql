WITH postings AS (
    SELECT posting.CustomerKey, BranchKey, Amount FROM fact_transactions posting JOIN dim_account USING (AccountKey)
), facts (ending, CustomerKey, BranchKey, value) AS (
    SELECT '_transactions', CustomerKey, BranchKey, 1::DECIMAL(18, 2) FROM postings
    UNION ALL SELECT '_transaction_amount', CustomerKey, BranchKey, Amount FROM postings
    UNION ALL SELECT '_loans', CustomerKey, NULL, 1 FROM fact_loans
    UNION ALL SELECT '_loan_amount', CustomerKey, NULL, LoanAmount FROM fact_loans
    UNION ALL SELECT '_complaints', CustomerKey, BranchKey, 1 FROM fact_complaints
), reported (view_name, measure, total) AS (
    SELECT 'customer_summary', *
    FROM (SELECT sum(COLUMNS('transaction|loan|complaint'))::DECIMAL(38, 2) FROM customer_summary)
        UNPIVOT INCLUDE NULLS (total FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'branch_performance', *
    FROM (SELECT sum(COLUMNS('transaction|complaint'))::DECIMAL(38, 2) FROM branch_performance)
        UNPIVOT INCLUDE NULLS (total FOR measure IN (COLUMNS(*)))
    UNION ALL
    SELECT 'loan_performance', 'total_loans', sum(total_loans)::DECIMAL(38, 2) FROM loan_performance
    UNION ALL
    SELECT 'complaint_analysis', 'total_complaints', sum(total_complaints)::DECIMAL(38, 2) FROM complaint_analysis
)
SELECT view_name, measure, coalesce(total, 0) AS view_total, coalesce(sum(value), 0) AS fact_total,
    coalesce(sum(value) FILTER (
        view_name = 'customer_summary' AND CustomerKey IS NULL OR view_name = 'branch_performance' AND BranchKey IS NULL
    ), 0) AS unassigned,
    view_total + unassigned - fact_total AS difference
FROM reported LEFT JOIN facts ON ends_with(measure, ending)
GROUP BY view_name, measure, total
