SELECT @trim(branch_id) AS branch_id, @trim(branch_name) AS branch_name, trim(@upper(city), ' ') AS city,
    @trim(region) AS region, @date(opening_date) AS opening_date
FROM raw_branches raw
WHERE @id(raw.branch_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @id(raw.branch_id) ORDER BY row_no) = 1
