-- uses: fact_orders
SELECT year, month, order_status, count(*) AS order_count,
       count(*) FILTER (is_delayed) AS delayed_orders,
       sum(total_items)::BIGINT AS item_count,
       sum(total_order_value::DECIMAL(28, 2))::DOUBLE AS revenue,
       sum(total_payment::DECIMAL(28, 2))::DOUBLE AS amount_paid,
       revenue / order_count AS avg_order_value
FROM (SELECT DISTINCT ON (order_id) * FROM fact_orders WHERE order_id IS NOT NULL)
GROUP BY year, month, order_status
