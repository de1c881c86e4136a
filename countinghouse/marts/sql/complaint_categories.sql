SELECT min(ComplaintCategory) AS ComplaintCategory, count(*) AS complaint_count
FROM fact_complaints
GROUP BY @upper(ComplaintCategory)
ORDER BY complaint_count DESC
