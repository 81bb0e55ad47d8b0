SELECT DISTINCT * EXCLUDE (product_photos_qty) FROM raw_products
