-- with: warehouse
WITH m AS (
  SELECT d.year, d.month, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue,
         d.year * 12 + d.month - 1 AS idx
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key
  GROUP BY d.year, d.month
)
SELECT a.year, a.month, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS change_ratio
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
