-- with: warehouse
SELECT CAST(sale_date_key // 10000 AS INTEGER) AS sale_year, CAST(count(*) AS BIGINT) AS rows
FROM fact_sales GROUP BY 1
