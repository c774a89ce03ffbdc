-- with: warehouse
SELECT * FROM dim_product
