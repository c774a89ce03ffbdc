-- with: warehouse
SELECT table_name, rows FROM (
  SELECT 'dim_date' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_date
  UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
  UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
  UNION ALL SELECT 'dim_pet', count(*) FROM dim_pet
  UNION ALL SELECT 'dim_pet_category', count(*) FROM dim_pet_category
  UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
  UNION ALL SELECT 'dim_store', count(*) FROM dim_store
  UNION ALL SELECT 'dim_product', count(*) FROM dim_product
  UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
) ORDER BY table_name
