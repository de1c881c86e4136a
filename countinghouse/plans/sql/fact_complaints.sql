SELECT @surrogate_key(complaint_id) AS ComplaintKey, CustomerKey, BranchKey, @date_key(complaint_date) AS DateKey,
    complaint_category AS ComplaintCategory, complaint_status AS ComplaintStatus,
    if(resolution_days >= 0, resolution_days, NULL) AS ResolutionDays, customer.customer_id, branch.branch_id
FROM silver_complaints complaint
LEFT JOIN dim_customer customer ON @upper(customer.customer_id) = @upper(complaint.customer_id)
LEFT JOIN dim_branch branch ON @upper(branch.branch_id) = @upper(complaint.branch_id)
WHERE complaint_date IS NOT NULL
