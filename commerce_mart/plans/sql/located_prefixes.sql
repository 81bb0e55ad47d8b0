-- uses: postal_centroids
-- Each prefix with finite coordinates as a unit vector. Two such vectors at distance d are
-- 2 * 6371 * asin(d / 2) km apart on the Earth.
SELECT zip_code_prefix, latitude, longitude,
       CASE WHEN isfinite(latitude + longitude) THEN
           [cos(radians(latitude)) * cos(radians(longitude)),
            cos(radians(latitude)) * sin(radians(longitude)),
            sin(radians(latitude))]
       END AS direction
FROM postal_centroids
WHERE direction IS NOT NULL
