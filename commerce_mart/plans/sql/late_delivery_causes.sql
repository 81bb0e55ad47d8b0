-- uses: orders_clean
SELECT order_id, delivery_delay_days, shipping_deadline, handed_over_at,
       CASE WHEN handed_over_at > shipping_deadline THEN 'seller'
            WHEN handed_over_at <= shipping_deadline THEN 'carrier' ELSE 'unknown' END AS cause,
       epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval_hours,
       epoch(handed_over_at - order_approved_at) / 3600 AS handling_hours,
       epoch(order_delivered_customer_date - handed_over_at) / 3600 AS transit_hours
FROM orders_clean
JOIN (
    SELECT order_id, max(try_cast(t AS TIMESTAMP)) FILTER (
        regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})?')
        AND t NOT LIKE '0000%') AS handed_over_at
    FROM (SELECT order_id, trim(order_delivered_carrier_date, ' ') AS t FROM raw_orders)
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, max(shipping_limit_date) AS shipping_deadline
    FROM raw_order_items GROUP BY order_id
) USING (order_id)
WHERE is_delayed
