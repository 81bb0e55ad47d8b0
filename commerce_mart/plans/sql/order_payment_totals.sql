SELECT order_id, coalesce(sum(payment_value), 0)::DOUBLE AS total_payment,
       count(*) AS payment_count, max(payment_installments) AS max_installments
FROM raw_order_payments
WHERE order_id IS NOT NULL
GROUP BY order_id
