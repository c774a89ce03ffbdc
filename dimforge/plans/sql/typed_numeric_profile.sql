-- with: typed
SELECT 'customer_age' AS column_name, CAST(count(customer_age) AS BIGINT) AS non_null, CAST(min(customer_age) AS DECIMAL(38,18)) AS min_value, CAST(max(customer_age) AS DECIMAL(38,18)) AS max_value, avg(CAST(customer_age AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'product_quantity' AS column_name, CAST(count(product_quantity) AS BIGINT) AS non_null, CAST(min(product_quantity) AS DECIMAL(38,18)) AS min_value, CAST(max(product_quantity) AS DECIMAL(38,18)) AS max_value, avg(CAST(product_quantity AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'sale_customer_id' AS column_name, CAST(count(sale_customer_id) AS BIGINT) AS non_null, CAST(min(sale_customer_id) AS DECIMAL(38,18)) AS min_value, CAST(max(sale_customer_id) AS DECIMAL(38,18)) AS max_value, avg(CAST(sale_customer_id AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'sale_seller_id' AS column_name, CAST(count(sale_seller_id) AS BIGINT) AS non_null, CAST(min(sale_seller_id) AS DECIMAL(38,18)) AS min_value, CAST(max(sale_seller_id) AS DECIMAL(38,18)) AS max_value, avg(CAST(sale_seller_id AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'sale_product_id' AS column_name, CAST(count(sale_product_id) AS BIGINT) AS non_null, CAST(min(sale_product_id) AS DECIMAL(38,18)) AS min_value, CAST(max(sale_product_id) AS DECIMAL(38,18)) AS max_value, avg(CAST(sale_product_id AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'sale_quantity' AS column_name, CAST(count(sale_quantity) AS BIGINT) AS non_null, CAST(min(sale_quantity) AS DECIMAL(38,18)) AS min_value, CAST(max(sale_quantity) AS DECIMAL(38,18)) AS max_value, avg(CAST(sale_quantity AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'product_reviews' AS column_name, CAST(count(product_reviews) AS BIGINT) AS non_null, CAST(min(product_reviews) AS DECIMAL(38,18)) AS min_value, CAST(max(product_reviews) AS DECIMAL(38,18)) AS max_value, avg(CAST(product_reviews AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'product_price' AS column_name, CAST(count(product_price) AS BIGINT) AS non_null, CAST(min(product_price) AS DECIMAL(38,18)) AS min_value, CAST(max(product_price) AS DECIMAL(38,18)) AS max_value, avg(CAST(product_price AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'sale_total_price' AS column_name, CAST(count(sale_total_price) AS BIGINT) AS non_null, CAST(min(sale_total_price) AS DECIMAL(38,18)) AS min_value, CAST(max(sale_total_price) AS DECIMAL(38,18)) AS max_value, avg(CAST(sale_total_price AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'product_weight' AS column_name, CAST(count(product_weight) AS BIGINT) AS non_null, CAST(min(product_weight) AS DECIMAL(38,18)) AS min_value, CAST(max(product_weight) AS DECIMAL(38,18)) AS max_value, avg(CAST(product_weight AS DOUBLE)) AS mean FROM typed
UNION ALL
SELECT 'product_rating' AS column_name, CAST(count(product_rating) AS BIGINT) AS non_null, CAST(min(product_rating) AS DECIMAL(38,18)) AS min_value, CAST(max(product_rating) AS DECIMAL(38,18)) AS max_value, avg(CAST(product_rating AS DOUBLE)) AS mean FROM typed
