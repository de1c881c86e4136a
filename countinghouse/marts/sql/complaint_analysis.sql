SELECT min(region) AS region, min(branch_name) AS branch_name, min(ComplaintCategory) AS ComplaintCategory,
    count(*) AS total_complaints, avg(ResolutionDays) AS avg_resolution_days,
    count(*) FILTER (@upper(ComplaintStatus) = 'OPEN') AS open_count,
    count(*) FILTER (@upper(ComplaintStatus) = 'ESCALATED') AS escalated_count,
    count(*) FILTER (@upper(ComplaintStatus) = 'RESOLVED') AS resolved_count
FROM fact_complaints LEFT JOIN dim_branch USING (BranchKey)
GROUP BY @upper(region), @upper(branch_name), @upper(ComplaintCategory)
