-- with: warehouse
SELECT s.store_key, s.name, s.city, s.country, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_store s ON s.store_id = f.store_id
GROUP BY s.store_key, s.name, s.city, s.country
