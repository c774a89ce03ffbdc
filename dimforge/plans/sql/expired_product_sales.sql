-- with: warehouse
SELECT p.product_src_id, p.expiry_date, CAST(count(*) AS BIGINT) AS expired_sales,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS expired_revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_date d ON d.date_key = f.sale_date_key
WHERE p.expiry_date IS NOT NULL AND p.expiry_date < d.date
GROUP BY p.product_src_id, p.expiry_date
