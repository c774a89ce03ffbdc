-- with: warehouse
SELECT c.customer_src_id, CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue, min(d.date) AS first_sale_date,
       max(d.date) AS last_sale_date, CAST(count(DISTINCT d.date) AS BIGINT) AS active_days
FROM fact_sales f JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_date d ON d.date_key = f.sale_date_key
GROUP BY c.customer_src_id
