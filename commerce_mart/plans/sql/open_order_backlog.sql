-- uses: customer_orders
SELECT customer_state, day::DATE AS backlog_date, count(*) AS open_orders,
       count(*) FILTER (order_estimated_delivery_date::DATE < day) AS overdue_orders
FROM customer_orders
JOIN generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) calendar(day)
  ON purchase_date <= day AND day < coalesce(order_delivered_customer_date::DATE, DATE '9999-12-31')
WHERE lower(trim(order_status, ' ')) NOT IN ('canceled', 'unavailable')
GROUP BY ALL
