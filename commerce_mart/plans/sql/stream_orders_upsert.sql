-- uses: orders_upsert
SELECT * FROM orders_upsert
