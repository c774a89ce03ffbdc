-- with: warehouse
SELECT p.category, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
GROUP BY p.category
ORDER BY revenue DESC NULLS LAST, p.category ASC NULLS LAST
LIMIT 10
