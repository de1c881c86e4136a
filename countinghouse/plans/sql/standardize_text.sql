SELECT row_no, @proper(first_name) AS first_name, @proper(last_name) AS last_name,
    nullif(@trim(email), '') AS email, @trim(address) AS address, trim(@upper(city), ' ') AS city,
    replace(@upper(postcode), ' ', '') AS postcode
FROM raw_customers
