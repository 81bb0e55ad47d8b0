-- uses: product_categories
SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY amount DESC, product_id))
           ::INTEGER AS place,
       product_id, units, amount::DOUBLE AS revenue
FROM (SELECT product_id, count(*) AS units, coalesce(sum(price), 0) AS amount
      FROM raw_order_items WHERE product_id IS NOT NULL GROUP BY product_id)
LEFT JOIN product_categories USING (product_id)
QUALIFY place <= 10
