SELECT min(branch_name) AS branch_name, min(region) AS region, count(*) AS complaint_count
FROM fact_complaints JOIN dim_branch USING (BranchKey)
GROUP BY @upper(branch_name), @upper(region)
ORDER BY complaint_count DESC
