-- uses: postal_points
WITH centred AS (
    SELECT *, median(latitude) OVER area AS mid_lat, median(longitude) OVER area AS mid_lng
    FROM postal_points
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    WINDOW area AS (PARTITION BY zip_code_prefix)
)
SELECT zip_code_prefix, latitude, longitude,
       2 * 6371 * asin(sqrt(least(1,
           sin(radians(latitude - mid_lat) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(mid_lat))
             * sin(radians(longitude - mid_lng) / 2) ** 2))) AS distance_km
FROM centred
WHERE distance_km > 100
