WITH cases AS (
    SELECT branch_id, strptime(DateKey::VARCHAR, '%Y%m%d')::DATE AS opened, ResolutionDays,
        coalesce(@upper(ComplaintStatus) IN ('OPEN', 'ESCALATED'), false) AS never_closes
    FROM fact_complaints
    WHERE DateKey BETWEEN 20000101 AND 20360101 AND (never_closes OR ResolutionDays IS NOT NULL)
), month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(opened)), max(opened), INTERVAL 1 MONTH)))
        AS month_end
    FROM cases
)
SELECT month_end, branch_id, count(*) AS pending_count, max(month_end - opened)::INTEGER AS oldest_days
FROM month_ends JOIN cases ON opened <= month_end AND (never_closes OR month_end - opened < ResolutionDays)
GROUP BY month_end, branch_id
