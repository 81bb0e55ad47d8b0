-- uses: orders_clean, customers_resolved
-- Every cleaned order with an id, its resolved customer and the sum of its prices.
SELECT *, order_purchase_timestamp::DATE AS purchase_date,
       (SELECT coalesce(sum(price), 0) FROM raw_order_items i WHERE i.order_id = o.order_id)
           AS order_revenue
FROM orders_clean o LEFT JOIN customers_resolved USING (customer_id)
WHERE order_id IS NOT NULL
