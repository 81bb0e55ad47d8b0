-- uses: product_categories
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category
    FROM raw_order_items JOIN product_categories USING (product_id)
    WHERE order_id IS NOT NULL
), baskets AS (
    SELECT order_id, list(category) AS held, count(*) OVER () AS n FROM members GROUP BY order_id
), grown(chosen, held, n) AS (
    SELECT []::VARCHAR[], held, n FROM baskets
    UNION ALL
    SELECT list_append(chosen, category), held, n
    FROM (SELECT *, unnest(held) AS category FROM grown)
    WHERE len(chosen) = 0 OR category > chosen[-1]
    QUALIFY count(*) OVER (PARTITION BY chosen, category) >= greatest(3, n / 1000)
)
SELECT array_to_string(chosen, ',') AS categories, len(chosen)::INTEGER AS set_size,
       count(*) AS order_count, count(*) / n AS support
FROM grown
WHERE len(chosen) > 0
GROUP BY chosen, n
