SELECT @trim(customer_id) AS customer_id, @proper(first_name) AS first_name, @proper(last_name) AS last_name,
    @trim(gender) AS gender, @date(date_of_birth) AS date_of_birth, nullif(@trim(email), '') AS email,
    coalesce(regexp_full_match(raw.email, '[^ ]+@[^ ]+\.[^ ]+'), false) AS is_email_valid,
    @trim(phone_number) AS phone_number, @trim(address) AS address, trim(@upper(city), ' ') AS city,
    replace(@upper(postcode), ' ', '') AS postcode, @date(customer_since) AS customer_since,
    @trim(employment_status) AS employment_status, @money(annual_income) AS annual_income
FROM raw_customers raw
WHERE @id(raw.customer_id) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY @id(raw.customer_id) ORDER BY row_no) = 1
