-- with: warehouse
WITH daily AS (
  SELECT d.date, sum(f.total_price) AS daily
  FROM dim_date d LEFT JOIN fact_sales f ON f.sale_date_key = d.date_key
  GROUP BY d.date
)
SELECT date, CAST(daily AS DECIMAL(22,2)) AS daily_revenue,
       CAST(sum(daily) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2))
         AS cumulative_revenue
FROM daily
