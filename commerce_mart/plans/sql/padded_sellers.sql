SELECT * REPLACE (
    repeat('0', 5 - length(seller_zip_code_prefix)) || seller_zip_code_prefix
        AS seller_zip_code_prefix)
FROM raw_sellers
