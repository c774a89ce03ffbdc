-- with: warehouse
SELECT CAST(sum(CASE WHEN sale_date_key IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_sale_date,
       CAST(sum(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_customer,
       CAST(sum(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_seller,
       CAST(sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_product,
       CAST(sum(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_store
FROM fact_sales
