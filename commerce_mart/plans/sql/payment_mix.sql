-- uses: orders_clean
SELECT year, month, kind AS payment_type, count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(payment_value), 0)::DOUBLE AS amount_paid,
       amount_paid / nullif(sum(sum(payment_value)) OVER (PARTITION BY year, month), 0)::DOUBLE
           AS value_share,
       avg(payment_installments) AS avg_installments
FROM (SELECT *, year(order_purchase_timestamp)::INTEGER AS year,
             month(order_purchase_timestamp)::INTEGER AS month,
             lower(trim(payment_type, ' ')) AS kind
      FROM raw_order_payments JOIN orders_clean USING (order_id)
      WHERE order_purchase_timestamp IS NOT NULL)
GROUP BY year, month, kind
