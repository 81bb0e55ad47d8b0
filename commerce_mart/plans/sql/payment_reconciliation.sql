WITH lines AS (
    SELECT order_id, coalesce(price, 0) + coalesce(freight_value, 0) AS due FROM raw_order_items
    UNION ALL BY NAME
    SELECT order_id, coalesce(payment_value, 0) AS paid FROM raw_order_payments
), sums AS (
    SELECT order_id, sum(due) AS due, sum(paid) AS paid FROM lines GROUP BY order_id
)
SELECT order_id, coalesce(due, 0)::DOUBLE AS amount_due, coalesce(paid, 0)::DOUBLE AS amount_paid,
       (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference,
       CASE WHEN due IS NULL THEN 'no_items'
            WHEN paid IS NULL THEN 'no_payments'
            WHEN paid - due > 0.01 THEN 'overpaid'
            WHEN paid - due < -0.01 THEN 'underpaid' END AS finding
FROM sums
WHERE order_id IS NOT NULL AND finding IS NOT NULL
