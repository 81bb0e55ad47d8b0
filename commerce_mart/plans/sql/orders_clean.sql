-- uses: order_rows
SELECT * EXCLUDE (exported_at, place_in_export)
FROM order_rows
WHERE exported_at IS NULL AND order_status IS NOT NULL AND place_in_export = 1
