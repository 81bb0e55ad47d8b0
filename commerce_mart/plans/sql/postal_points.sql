SELECT repeat('0', 5 - length(geolocation_zip_code_prefix)) || geolocation_zip_code_prefix
           AS zip_code_prefix,
       geolocation_lat AS latitude,
       geolocation_lng AS longitude
FROM raw_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
