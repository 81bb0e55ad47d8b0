-- uses: customer_orders
SELECT * EXCLUDE (days), delayed_orders / nullif(delivered_orders, 0) AS delay_rate,
       list_avg(days) AS avg_days,
       days[(delivered_orders + 1) // 2] AS median_days,
       days[(9 * delivered_orders + 9) // 10] AS p90_days
FROM (SELECT customer_state, year(purchase_date)::INTEGER AS year,
             month(purchase_date)::INTEGER AS month, count(*) AS order_count,
             count(order_delivered_customer_date) AS delivered_orders,
             count(*) FILTER (is_delayed) AS delayed_orders,
             list(days_to_deliver ORDER BY days_to_deliver NULLS LAST) AS days
      FROM customer_orders
      WHERE purchase_date IS NOT NULL
      GROUP BY ALL)
