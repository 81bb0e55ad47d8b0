SELECT product_id, min(product_category_name) AS product_category_name
FROM raw_products
WHERE product_category_name IS NOT NULL
GROUP BY product_id
