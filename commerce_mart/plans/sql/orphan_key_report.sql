-- uses: padded_customers, padded_sellers, postal_points
WITH links(child_table, child_column, children) AS (
    SELECT 'raw_orders', 'customer_id',
           list({key: customer_id, found: customer_id IN (SELECT customer_id FROM raw_customers)})
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', 'order_id',
           list({key: order_id, found: order_id IN (SELECT order_id FROM raw_orders)})
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', 'order_id',
           list({key: order_id, found: order_id IN (SELECT order_id FROM raw_orders)})
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews', 'order_id',
           list({key: order_id, found: order_id IN (SELECT order_id FROM raw_orders)})
    FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_order_items', 'product_id',
           list({key: product_id, found: product_id IN (SELECT product_id FROM raw_products)})
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items', 'seller_id',
           list({key: seller_id, found: seller_id IN (SELECT seller_id FROM raw_sellers)})
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_customers', 'customer_zip_code_prefix',
           list({key: customer_zip_code_prefix,
                 found: customer_zip_code_prefix IN (SELECT zip_code_prefix FROM postal_points)})
    FROM padded_customers
    UNION ALL
    SELECT 'raw_sellers', 'seller_zip_code_prefix',
           list({key: seller_zip_code_prefix,
                 found: seller_zip_code_prefix IN (SELECT zip_code_prefix FROM postal_points)})
    FROM padded_sellers
)
SELECT child_table, child_column,
       count(child) AS row_count,
       count(child) - count(child.key) AS null_rows,
       count(child.key) FILTER (child.found IS NOT TRUE) AS orphan_rows,
       count(DISTINCT child.key) FILTER (child.found IS NOT TRUE) AS orphan_keys
FROM (SELECT child_table, child_column, unnest(coalesce(children, [NULL])) AS child FROM links)
GROUP BY ALL
