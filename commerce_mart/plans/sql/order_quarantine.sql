-- uses: order_rows
SELECT order_id,
       CASE WHEN order_status IS NULL THEN 'null_status'
            WHEN place_in_export > 1 THEN 'duplicate'
            WHEN order_purchase_timestamp IS NULL THEN 'no_purchase_time' END AS reason,
       count(*) AS row_count
FROM order_rows
WHERE exported_at IS NULL AND reason IS NOT NULL
GROUP BY ALL
