WITH RECURSIVE held (customer_id, value) AS (
    SELECT customer_id, ['email', @upper(email)] FROM silver_customers WHERE is_email_valid
    UNION ALL
    SELECT customer_id, ['phone'] || regexp_extract_all(phone_number, '\d')
    FROM silver_customers
    WHERE len(regexp_extract_all(phone_number, '\d')) >= 7
    UNION ALL
    SELECT customer_id, ['home', @upper(first_name), @upper(last_name), date_of_birth::VARCHAR, postcode]
    FROM silver_customers
    WHERE first_name <> '' AND last_name <> '' AND date_of_birth IS NOT NULL AND postcode <> ''
), genuine AS (
    SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY value) <= 20
), reach (customer_id, member) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT reach.customer_id, other.customer_id
    FROM reach JOIN genuine own ON own.customer_id = member JOIN genuine other ON other.value = own.value
)
SELECT customer_id, arg_min(member, @upper(member)) AS master_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
