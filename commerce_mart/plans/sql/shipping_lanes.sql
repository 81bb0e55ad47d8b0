-- uses: shipments
SELECT seller_state, customer_state, count(*) AS units, count(distance_km) AS located_units,
       avg(distance_km) AS avg_distance_km, avg(freight_value)::DOUBLE AS avg_freight,
       avg(days_to_deliver) AS avg_days_to_deliver
FROM shipments
GROUP BY ALL
