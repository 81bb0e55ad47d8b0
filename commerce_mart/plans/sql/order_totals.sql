-- uses: order_item_totals, order_payment_totals
-- Item and payment totals of every order id in the snapshot or the updates.
SELECT order_id, coalesce(COLUMNS('^total_.*'), 0) AS "\0", payment_count, max_installments
FROM (SELECT order_id FROM raw_orders UNION SELECT order_id FROM raw_order_updates)
LEFT JOIN order_item_totals USING (order_id)
LEFT JOIN order_payment_totals USING (order_id)
