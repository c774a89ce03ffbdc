-- with: warehouse
WITH per AS (
  SELECT d.year, d.month, f.customer_id, count(*) AS n
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key
  WHERE f.customer_id IS NOT NULL
  GROUP BY d.year, d.month, f.customer_id
)
SELECT year, month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS share
FROM per GROUP BY year, month
