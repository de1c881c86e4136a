SELECT avg(ResolutionDays) AS avg_resolution_days
FROM fact_complaints
