-- uses: padded_customers, postal_centroids
SELECT DISTINCT c.*, latitude, longitude
FROM padded_customers c LEFT JOIN postal_centroids ON customer_zip_code_prefix = zip_code_prefix
