-- uses: customer_orders
SELECT CASE grouping(customer_state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
           AS level,
       customer_state, city AS customer_city, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count,
       coalesce(sum(order_revenue), 0)::DOUBLE AS revenue
FROM (SELECT *, translate(lower(trim(customer_city, ' ')), 'áàâãéêíóôõúüç', 'aaaaeeiooouuc') AS city
      FROM customer_orders)
GROUP BY ROLLUP (customer_state, city)
