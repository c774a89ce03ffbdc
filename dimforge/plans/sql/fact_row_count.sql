-- with: warehouse
SELECT CAST(count(*) AS BIGINT) AS fact_sales_rows FROM fact_sales
