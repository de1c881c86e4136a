WITH history AS (
    SELECT *, (SELECT cutoff FROM churn_cutoff) AS cutoff FROM calendar_transactions WHERE customer_id IS NOT NULL
)
SELECT customer_id, right(customer_id, 1) IN ('0', '5') AS is_test,
    (cutoff - max(day) FILTER (day < cutoff))::INTEGER AS days_inactive,
    count(*) FILTER (day < cutoff) AS transaction_count,
    (
        SELECT count(*) FROM fact_complaints complaint
        WHERE complaint.customer_id = history.customer_id AND complaint.DateKey < @date_key(cutoff)
    ) AS complaint_count,
    max(day) < cutoff AS churned
FROM history
GROUP BY customer_id, cutoff
HAVING min(day) < cutoff
