-- with: warehouse
SELECT p.product_src_id, p.name, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY p.product_src_id, p.name
ORDER BY units DESC NULLS LAST, p.product_src_id ASC
LIMIT 10
