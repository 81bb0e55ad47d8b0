WITH keyed AS (
    SELECT 'raw_orders' AS table_name, order_id AS key, to_json(t) AS whole FROM raw_orders t
    UNION ALL SELECT 'raw_customers', customer_id, to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_order_items', order_id || '/' || order_item_id, to_json(t)
              FROM raw_order_items t
    UNION ALL SELECT 'raw_order_payments', order_id || '/' || payment_sequential, to_json(t)
              FROM raw_order_payments t
    UNION ALL SELECT 'raw_order_reviews', review_id, to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'raw_products', product_id, to_json(t) FROM raw_products t
    UNION ALL SELECT 'raw_sellers', seller_id, to_json(t) FROM raw_sellers t
), compared AS (
    SELECT *, count(DISTINCT whole) OVER (PARTITION BY table_name, key) AS versions FROM keyed
)
SELECT table_name,
       count(whole) AS row_count,
       count(whole) - count(key) AS null_key_rows,
       count(DISTINCT key) AS distinct_keys,
       count(whole) - count(DISTINCT whole) AS repeated_rows,
       count(DISTINCT key) FILTER (versions > 1) AS conflicting_keys
FROM unnest(['raw_orders', 'raw_customers', 'raw_order_items', 'raw_order_payments',
             'raw_order_reviews', 'raw_products', 'raw_sellers']) names(table_name)
LEFT JOIN compared USING (table_name)
GROUP BY table_name
