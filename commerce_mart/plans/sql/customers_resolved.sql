-- uses: padded_customers
SELECT * EXCLUDE (copies),
       CAST(sum(copies) OVER (PARTITION BY customer_id) AS BIGINT) AS row_count,
       count(*) OVER (PARTITION BY customer_id) AS version_count
FROM (SELECT *, count(*) AS copies FROM padded_customers GROUP BY ALL)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY customer_unique_id NULLS LAST, customer_zip_code_prefix NULLS LAST,
             customer_city NULLS LAST, customer_state NULLS LAST) = 1
