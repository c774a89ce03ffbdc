-- with: warehouse
WITH j AS (
  SELECT c.country, p.category, f.total_price
  FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
  JOIN dim_product p ON p.product_id = f.product_id
)
SELECT 'pair' AS level, country, category, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(total_price) AS DECIMAL(22,2)) AS revenue FROM j GROUP BY country, category
UNION ALL
SELECT 'country', country, NULL, CAST(count(*) AS BIGINT), CAST(sum(total_price) AS DECIMAL(22,2))
FROM j GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, CAST(count(*) AS BIGINT), CAST(sum(total_price) AS DECIMAL(22,2)) FROM j
