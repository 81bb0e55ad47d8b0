-- uses: postal_points
SELECT zip_code_prefix, count(*) AS point_count,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM postal_points
GROUP BY zip_code_prefix
