-- uses: customer_orders
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY customer_unique_id
                              ORDER BY order_purchase_timestamp, order_id) AS nth,
           row_number() OVER (PARTITION BY customer_unique_id, customer_zip_code_prefix
                              ORDER BY order_purchase_timestamp, order_id) AS nth_there
    FROM customer_orders
    WHERE purchase_date IS NOT NULL AND customer_unique_id IS NOT NULL
      AND customer_zip_code_prefix IS NOT NULL
), stays AS (
    SELECT customer_unique_id, customer_zip_code_prefix, min(nth) AS first_order,
           min(order_purchase_timestamp) AS valid_from, count(*) AS order_count
    FROM numbered
    GROUP BY customer_unique_id, customer_zip_code_prefix, nth - nth_there
)
SELECT customer_unique_id, (row_number() OVER buyer)::INTEGER AS version, customer_zip_code_prefix,
       valid_from, lead(valid_from) OVER buyer AS valid_to,
       lead(valid_from) OVER buyer IS NULL AS is_current, order_count
FROM stays
WINDOW buyer AS (PARTITION BY customer_unique_id ORDER BY first_order)
