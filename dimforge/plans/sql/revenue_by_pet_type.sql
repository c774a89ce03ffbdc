-- with: warehouse
SELECT pt.pet_type, CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS sales,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_pet pt ON pt.pet_id = c.pet_id
GROUP BY pt.pet_type
