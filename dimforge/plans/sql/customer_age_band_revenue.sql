-- with: warehouse
SELECT CAST(floor(c.age / 10) * 10 AS INTEGER) AS band_start, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
GROUP BY 1
