-- uses: fact_orders, fact_reviews, dim_customers, dim_products, dim_sellers
SELECT 'fact_orders' AS table_name, count(*) AS row_count, true AS loaded FROM fact_orders
UNION ALL SELECT 'fact_reviews', count(*), true FROM fact_reviews
UNION ALL SELECT 'dim_customers', count(*), true FROM dim_customers
UNION ALL SELECT 'dim_products', count(*), true FROM dim_products
UNION ALL SELECT 'dim_sellers', count(*), true FROM dim_sellers
