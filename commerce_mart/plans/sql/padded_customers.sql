SELECT * REPLACE (
    repeat('0', 5 - length(customer_zip_code_prefix)) || customer_zip_code_prefix
        AS customer_zip_code_prefix)
FROM raw_customers
