-- uses: padded_sellers, postal_centroids
SELECT DISTINCT s.*, latitude, longitude
FROM padded_sellers s LEFT JOIN postal_centroids ON seller_zip_code_prefix = zip_code_prefix
