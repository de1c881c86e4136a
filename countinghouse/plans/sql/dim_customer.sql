SELECT @surrogate_key(customer_id) AS CustomerKey, customer_id, first_name, last_name, gender, date_of_birth,
    (2026 - year(date_of_birth) - (strftime(date_of_birth, '%m%d') > '0101')::INTEGER)::INTEGER AS age,
    email, employment_status, annual_income, city, postcode, customer_since
FROM silver_customers
