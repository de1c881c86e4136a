WITH holdings (CustomerKey, kind, amount) AS (
    SELECT CustomerKey, 'account', current_balance FROM located_accounts
    UNION ALL SELECT CustomerKey, 'transaction', Amount FROM fact_transactions
    UNION ALL SELECT CustomerKey, 'loan', LoanAmount FROM fact_loans
    UNION ALL SELECT CustomerKey, 'complaint', NULL FROM fact_complaints
), held AS (
    SELECT CustomerKey,
        count(*) FILTER (kind = 'account') AS a, count(*) FILTER (kind = 'transaction') AS t,
        count(*) FILTER (kind = 'loan') AS l, count(*) FILTER (kind = 'complaint') AS c,
        coalesce(sum(amount) FILTER (kind = 'account'), 0) AS balance,
        coalesce(sum(amount) FILTER (kind = 'transaction'), 0) AS transacted,
        coalesce(sum(amount) FILTER (kind = 'loan'), 0) AS borrowed
    FROM dim_customer LEFT JOIN holdings USING (CustomerKey)
    GROUP BY CustomerKey
)
SELECT CustomerKey, customer_id, first_name, last_name, age, employment_status, annual_income, city, customer_since,
    a AS total_accounts, balance AS total_balance, t AS total_transactions,
    TRY(transacted * greatest(a, 1) * greatest(l, 1) * greatest(c, 1)) AS total_transaction_amount,
    l AS total_loans, TRY(borrowed * greatest(a, 1) * greatest(t, 1) * greatest(c, 1)) AS total_loan_amount,
    c AS total_complaints, transacted AS corrected_transaction_amount, borrowed AS corrected_loan_amount
FROM dim_customer JOIN held USING (CustomerKey)
