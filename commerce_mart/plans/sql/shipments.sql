-- uses: customer_orders, padded_sellers, located_prefixes
SELECT product_id, freight_value, days_to_deliver, seller_state, customer_state,
       2 * 6371 * asin(list_distance(a.direction, b.direction) / 2) AS distance_km
FROM raw_order_items
JOIN customer_orders USING (order_id)
LEFT JOIN (SELECT DISTINCT ON (seller_id) * FROM padded_sellers
           ORDER BY seller_zip_code_prefix NULLS LAST, seller_state NULLS LAST) USING (seller_id)
LEFT JOIN located_prefixes a ON a.zip_code_prefix = seller_zip_code_prefix
LEFT JOIN located_prefixes b ON b.zip_code_prefix = customer_zip_code_prefix
