WITH gaps AS (
    SELECT complaint_id, customer.customer_id, complaint_date, Amount,
        make_date(DateKey // 10000, DateKey // 100 % 100, DateKey % 100) - complaint_date AS days_later
    FROM silver_complaints complaint
    JOIN dim_customer customer ON @upper(customer.customer_id) = @upper(complaint.customer_id)
    LEFT JOIN fact_transactions USING (CustomerKey)
    WHERE complaint_date IS NOT NULL
)
SELECT complaint_id, customer_id, complaint_date,
    count(*) FILTER (days_later BETWEEN -90 AND -1) AS count_before,
    coalesce(sum(Amount) FILTER (days_later BETWEEN -90 AND -1), 0) AS amount_before,
    count(*) FILTER (days_later BETWEEN 1 AND 90) AS count_after,
    coalesce(sum(Amount) FILTER (days_later BETWEEN 1 AND 90), 0) AS amount_after
FROM gaps
GROUP BY ALL
