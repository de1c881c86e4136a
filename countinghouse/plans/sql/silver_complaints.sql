SELECT @trim(complaint_id) AS complaint_id, @trim(customer_id) AS customer_id,
    @date(complaint_date) AS complaint_date,
    coalesce(nullif(@trim(complaint_category), ''), 'Uncategorized') AS complaint_category,
    @trim(complaint_status) AS complaint_status, @integer(resolution_days) AS resolution_days,
    coalesce(@integer(raw.resolution_days) >= 0, false) AS is_resolution_days_valid, @trim(branch_id) AS branch_id
FROM raw_complaints raw
WHERE @id(raw.complaint_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @id(raw.complaint_id) ORDER BY row_no) = 1
