-- uses: padded_customers, padded_sellers, located_prefixes
WITH areas AS (
    SELECT customer_zip_code_prefix, direction, count(DISTINCT customer_id) AS customer_count
    FROM padded_customers JOIN located_prefixes ON zip_code_prefix = customer_zip_code_prefix
    WHERE customer_id IS NOT NULL
    GROUP BY ALL
), shops AS (
    SELECT seller_id, direction AS site
    FROM padded_sellers JOIN located_prefixes ON zip_code_prefix = seller_zip_code_prefix
), distances AS (
    SELECT *, 2 * 6371 * asin(list_distance(direction, site) / 2) AS km
    FROM areas LEFT JOIN shops ON seller_id IS NOT NULL
)
SELECT customer_zip_code_prefix, customer_count,
       first(seller_id ORDER BY km, seller_id) AS seller_id, min(km) AS distance_km,
       count(DISTINCT seller_id) FILTER (km <= 50) AS sellers_within_50km
FROM distances
GROUP BY customer_zip_code_prefix, customer_count
