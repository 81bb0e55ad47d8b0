-- uses: orders_clean, padded_customers, order_totals
SELECT o.order_id, o.customer_id, c.* EXCLUDE (customer_id),
       o.* EXCLUDE (order_id, customer_id), t.* EXCLUDE (order_id),
       year(order_purchase_timestamp)::INTEGER AS year,
       month(order_purchase_timestamp)::INTEGER AS month
FROM orders_clean o
JOIN order_totals t ON t.order_id IS NOT DISTINCT FROM o.order_id
LEFT JOIN padded_customers c ON c.customer_id = o.customer_id
WHERE order_purchase_timestamp IS NOT NULL
