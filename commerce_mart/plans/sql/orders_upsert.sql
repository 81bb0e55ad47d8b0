-- uses: order_rows
SELECT * EXCLUDE (exported_at, place_in_export), exported_at
FROM order_rows
WHERE order_status IS NOT NULL AND place_in_export = 1
  AND (exported_at IS NULL OR order_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY exported_at DESC NULLS LAST) = 1
