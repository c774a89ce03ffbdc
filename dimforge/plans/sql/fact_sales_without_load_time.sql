-- with: warehouse
SELECT * FROM fact_sales
