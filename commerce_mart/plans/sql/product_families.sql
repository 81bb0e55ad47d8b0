-- uses: basket_members, products_bought_together
WITH RECURSIVE links AS (
    SELECT product_a AS here, product_b AS there FROM products_bought_together
    UNION ALL
    SELECT product_b, product_a FROM products_bought_together
), reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM basket_members
    UNION
    SELECT there, origin FROM reached JOIN links ON here = product_id WHERE origin < there
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached
GROUP BY product_id
