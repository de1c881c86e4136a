SELECT min(ComplaintCategory) AS ComplaintCategory, avg(ResolutionDays) AS avg_resolution_days
FROM fact_complaints
WHERE ResolutionDays >= 0
GROUP BY @upper(ComplaintCategory)
ORDER BY avg_resolution_days DESC
