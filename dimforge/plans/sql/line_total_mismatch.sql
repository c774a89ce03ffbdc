-- with: warehouse
SELECT p.product_src_id, CAST(count(*) AS BIGINT) AS mismatched_sales,
       CAST(max(abs(f.total_price - f.quantity * f.unit_price)) AS DECIMAL(24,2)) AS max_abs_difference
FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id
WHERE f.quantity IS NOT NULL AND f.unit_price IS NOT NULL AND f.total_price IS NOT NULL
  AND f.total_price <> f.quantity * f.unit_price
GROUP BY p.product_src_id
