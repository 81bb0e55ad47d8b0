-- uses: order_rows
SELECT order_purchase_timestamp::DATE AS purchase_date, count(DISTINCT order_id) AS order_count,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM order_rows
WHERE exported_at IS NULL AND order_id IS NOT NULL AND order_status IS NOT NULL
  AND purchase_date IS NOT NULL
GROUP BY purchase_date
