SELECT order_id, count(*) AS total_items, coalesce(sum(price), 0)::DOUBLE AS total_price,
       coalesce(sum(freight_value), 0)::DOUBLE AS total_freight,
       coalesce(sum(price) + sum(freight_value), 0)::DOUBLE AS total_order_value
FROM raw_order_items
WHERE order_id IS NOT NULL
GROUP BY order_id
