-- uses: orders_clean
WITH steps AS (
    SELECT order_id, lower(trim(order_status, ' ')) AS status, order_purchase_timestamp AS bought,
           order_approved_at AS approved, order_delivered_customer_date AS delivered
    FROM orders_clean
    WHERE order_id IS NOT NULL
)
SELECT order_id, 'approved_before_purchase' AS violation,
       date_diff('second', approved, bought) AS gap_seconds
FROM steps WHERE approved < bought
UNION ALL
SELECT order_id, 'delivered_before_purchase', date_diff('second', delivered, bought)
FROM steps WHERE delivered < bought
UNION ALL
SELECT order_id, 'delivered_before_approval', date_diff('second', delivered, approved)
FROM steps WHERE delivered < approved
UNION ALL
SELECT order_id, 'delivered_without_date', NULL
FROM steps WHERE status = 'delivered' AND delivered IS NULL
UNION ALL
SELECT order_id, 'date_without_delivered', NULL
FROM steps WHERE status <> 'delivered' AND delivered IS NOT NULL
