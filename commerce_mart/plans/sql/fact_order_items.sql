-- uses: orders_clean, product_categories
SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status,
       order_purchase_timestamp, is_delayed, product_category_name,
       (SELECT min(seller_state) FROM raw_sellers s WHERE s.seller_id = i.seller_id)
           AS seller_state,
       price::DOUBLE AS price, freight_value::DOUBLE AS freight_value,
       year(order_purchase_timestamp)::INTEGER AS year,
       month(order_purchase_timestamp)::INTEGER AS month
FROM raw_order_items i
JOIN orders_clean USING (order_id)
LEFT JOIN product_categories USING (product_id)
WHERE order_purchase_timestamp IS NOT NULL
