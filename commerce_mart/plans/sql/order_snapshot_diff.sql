-- uses: orders_clean, orders_upsert
SELECT n.order_id,
       CASE WHEN o.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       CASE WHEN o.order_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN n.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
           CASE WHEN n.order_status IS DISTINCT FROM o.order_status THEN 'order_status' END,
           CASE WHEN n.order_purchase_timestamp IS DISTINCT FROM o.order_purchase_timestamp
                THEN 'order_purchase_timestamp' END,
           CASE WHEN n.order_approved_at IS DISTINCT FROM o.order_approved_at
                THEN 'order_approved_at' END,
           CASE WHEN n.order_delivered_customer_date
                     IS DISTINCT FROM o.order_delivered_customer_date
                THEN 'order_delivered_customer_date' END,
           CASE WHEN n.order_estimated_delivery_date
                     IS DISTINCT FROM o.order_estimated_delivery_date
                THEN 'order_estimated_delivery_date' END
       ) END AS changed_columns,
       o.order_status AS old_status,
       n.order_status AS new_status
FROM orders_upsert n LEFT JOIN orders_clean o ON n.order_id = o.order_id
WHERE n.order_id IS NOT NULL AND changed_columns IS DISTINCT FROM ''
