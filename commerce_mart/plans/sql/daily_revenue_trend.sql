-- uses: customer_orders
WITH days AS (
    SELECT customer_state, purchase_date, count(*) AS order_count, sum(order_revenue) AS amount
    FROM customer_orders
    WHERE purchase_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.customer_state, d.purchase_date, d.order_count, d.amount::DOUBLE AS revenue,
       (sum(e.amount) FILTER (e.purchase_date > d.purchase_date - 7))::DOUBLE / 7 AS avg_revenue_7d,
       coalesce(sum(e.amount) FILTER (e.purchase_date = d.purchase_date - 7), 0)::DOUBLE
           AS revenue_week_before,
       sum(e.amount)::DOUBLE AS running_revenue
FROM days d
JOIN days e
  ON e.customer_state IS NOT DISTINCT FROM d.customer_state AND e.purchase_date <= d.purchase_date
GROUP BY d.customer_state, d.purchase_date, d.order_count, d.amount
