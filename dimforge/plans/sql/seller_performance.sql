-- with: warehouse
SELECT s.seller_src_id, CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue,
       CAST(count(DISTINCT f.customer_id) AS BIGINT) AS customers,
       min(d.date) AS first_sale_date, max(d.date) AS last_sale_date
FROM fact_sales f JOIN dim_seller s ON s.seller_id = f.seller_id
LEFT JOIN dim_date d ON d.date_key = f.sale_date_key
GROUP BY s.seller_src_id
