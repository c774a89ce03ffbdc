-- with: warehouse
SELECT p.product_src_id, p.price AS list_price, CAST(count(*) AS BIGINT) AS deviating_sales,
       min(f.unit_price) AS min_unit_price, max(f.unit_price) AS max_unit_price
FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
WHERE f.unit_price IS NOT NULL AND p.price IS NOT NULL AND f.unit_price <> p.price
GROUP BY p.product_src_id, p.price
