-- with: warehouse
SELECT c.name AS pet_category, CAST(count(*) AS BIGINT) AS sales, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_pet_category c ON c.pet_category_id = p.pet_category_id
GROUP BY c.name
