-- with: warehouse
SELECT s.supplier_key, s.name, CAST(count(DISTINCT f.product_id) AS BIGINT) AS products,
       CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
JOIN dim_supplier s ON s.supplier_id = p.supplier_id
GROUP BY s.supplier_key, s.name
