SELECT CAST(count(DISTINCT sale_customer_id) AS BIGINT) AS customers,
       CAST(count(DISTINCT sale_seller_id) AS BIGINT) AS sellers,
       CAST(count(DISTINCT sale_product_id) AS BIGINT) AS products,
       CAST(count(DISTINCT store_name) AS BIGINT) AS stores
FROM sale_rows
