-- Every row of the snapshot and of the updates, with its four times parsed.
SELECT order_id, customer_id, order_status, exported_at,
       times[1] AS order_purchase_timestamp,
       times[2] AS order_approved_at,
       times[3] AS order_delivered_customer_date,
       times[4] AS order_estimated_delivery_date,
       CAST(times[3]::DATE - times[1]::DATE AS INTEGER) AS days_to_deliver,
       CAST(times[3]::DATE - times[4]::DATE AS INTEGER) AS delivery_delay_days,
       coalesce(times[3]::DATE > times[4]::DATE, false) AS is_delayed,
       row_number() OVER (
           PARTITION BY order_id, exported_at, order_status IS NULL
           ORDER BY times[1] DESC NULLS LAST, times[3] DESC NULLS LAST, times[2] DESC NULLS LAST,
                    times[4] DESC NULLS LAST, order_status DESC, customer_id DESC NULLS LAST
       ) AS place_in_export
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(t, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2})? *')
                      AND trim(t, ' ') NOT LIKE '0000%'
                 THEN try_cast(trim(t, ' ') AS TIMESTAMP) END
            FOR t IN [order_purchase_timestamp, order_approved_at,
                      order_delivered_customer_date, order_estimated_delivery_date]] AS times
    FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM raw_order_updates)
)
