dim_date AS (
  SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, d AS date,
         CAST(year(d) AS SMALLINT) AS year, CAST(month(d) AS SMALLINT) AS month,
         CAST(day(d) AS SMALLINT) AS day, CAST(quarter(d) AS SMALLINT) AS quarter
  FROM (SELECT DISTINCT sale_date AS d FROM typed WHERE sale_date IS NOT NULL)
),
dim_pet_category AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS pet_category_id, name
  FROM (SELECT DISTINCT pet_category AS name FROM typed WHERE pet_category IS NOT NULL)
),
supplier_rows AS (
  SELECT md5(concat_ws('|', coalesce(supplier_name, ''), coalesce(supplier_email, ''),
             coalesce(supplier_phone, ''), coalesce(supplier_address, ''),
             coalesce(supplier_city, ''), coalesce(supplier_country, ''))) AS supplier_key,
         supplier_name AS name, supplier_contact AS contact, supplier_email AS email,
         supplier_phone AS phone, supplier_address AS address, supplier_city AS city,
         supplier_country AS country
  FROM typed WHERE supplier_name IS NOT NULL
),
dim_supplier AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_key) AS BIGINT) AS supplier_id,
         supplier_key, name, contact, email, phone, address, city, country
  FROM (SELECT *, row_number() OVER (PARTITION BY supplier_key ORDER BY name NULLS LAST,
               contact NULLS LAST, email NULLS LAST, phone NULLS LAST, address NULLS LAST,
               city NULLS LAST, country NULLS LAST) AS rn FROM supplier_rows)
  WHERE rn = 1
),
store_rows AS (
  SELECT md5(concat_ws('|', coalesce(store_name, ''), coalesce(store_location, ''),
             coalesce(store_city, ''), coalesce(store_state, ''),
             coalesce(store_country, ''))) AS store_key,
         store_name AS name, store_location AS location, store_city AS city,
         store_state AS state, store_country AS country, store_phone AS phone,
         store_email AS email
  FROM typed WHERE store_name IS NOT NULL
),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY store_key) AS BIGINT) AS store_id,
         store_key, name, location, city, state, country, phone, email
  FROM (SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY name NULLS LAST,
               location NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST,
               phone NULLS LAST, email NULLS LAST) AS rn FROM store_rows)
  WHERE rn = 1
),
dim_pet AS (
  SELECT CAST(row_number() OVER (ORDER BY pet_type NULLS LAST, pet_name NULLS LAST,
              pet_breed NULLS LAST) AS BIGINT) AS pet_id, pet_type, pet_name, pet_breed
  FROM (SELECT DISTINCT customer_pet_type AS pet_type, customer_pet_name AS pet_name,
               customer_pet_breed AS pet_breed FROM typed WHERE customer_pet_type IS NOT NULL)
),
customer_rows AS (
  SELECT t.sale_customer_id AS customer_src_id, t.customer_first_name AS first_name,
         t.customer_last_name AS last_name, t.customer_age AS age, t.customer_email AS email,
         t.customer_country AS country, t.customer_postal_code AS postal_code, p.pet_id
  FROM typed t
  LEFT JOIN dim_pet p
    ON t.customer_pet_type IS NOT DISTINCT FROM p.pet_type
   AND t.customer_pet_name IS NOT DISTINCT FROM p.pet_name
   AND t.customer_pet_breed IS NOT DISTINCT FROM p.pet_breed
  WHERE t.sale_customer_id IS NOT NULL
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_src_id) AS BIGINT) AS customer_id,
         customer_src_id, first_name, last_name, age, email, country, postal_code, pet_id
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_src_id ORDER BY first_name NULLS LAST,
               last_name NULLS LAST, age NULLS LAST, email NULLS LAST, country NULLS LAST,
               postal_code NULLS LAST, pet_id NULLS LAST) AS rn FROM customer_rows)
  WHERE rn = 1
),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY seller_src_id) AS BIGINT) AS seller_id,
         seller_src_id, first_name, last_name, email, country, postal_code
  FROM (SELECT sale_seller_id AS seller_src_id, seller_first_name AS first_name,
               seller_last_name AS last_name, seller_email AS email, seller_country AS country,
               seller_postal_code AS postal_code,
               row_number() OVER (PARTITION BY sale_seller_id ORDER BY seller_first_name NULLS LAST,
                 seller_last_name NULLS LAST, seller_email NULLS LAST, seller_country NULLS LAST,
                 seller_postal_code NULLS LAST) AS rn
        FROM typed WHERE sale_seller_id IS NOT NULL)
  WHERE rn = 1
),
product_rows AS (
  SELECT t.sale_product_id AS product_src_id, t.product_name AS name,
         t.product_category AS category, CAST(t.product_price AS DECIMAL(12,2)) AS price,
         t.product_quantity AS quantity, CAST(t.product_weight AS DECIMAL(12,3)) AS weight,
         t.product_color AS color, t.product_size AS size, t.product_brand AS brand,
         t.product_material AS material, t.product_description AS description,
         CAST(t.product_rating AS DECIMAL(3,1)) AS rating, t.product_reviews AS reviews,
         t.product_release_date AS release_date, t.product_expiry_date AS expiry_date,
         c.pet_category_id, s.supplier_id
  FROM typed t
  LEFT JOIN dim_pet_category c ON c.name = t.pet_category
  LEFT JOIN dim_supplier s
    ON t.supplier_name IS NOT NULL
   AND s.supplier_key = md5(concat_ws('|', coalesce(t.supplier_name, ''),
         coalesce(t.supplier_email, ''), coalesce(t.supplier_phone, ''),
         coalesce(t.supplier_address, ''), coalesce(t.supplier_city, ''),
         coalesce(t.supplier_country, '')))
  WHERE t.sale_product_id IS NOT NULL
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_src_id) AS BIGINT) AS product_id,
         product_src_id, name, category, price, quantity, weight, color, size, brand, material,
         description, rating, reviews, release_date, expiry_date, pet_category_id, supplier_id
  FROM (SELECT *, row_number() OVER (PARTITION BY product_src_id ORDER BY name NULLS LAST,
               category NULLS LAST, price NULLS LAST, quantity NULLS LAST, weight NULLS LAST,
               color NULLS LAST, size NULLS LAST, brand NULLS LAST, material NULLS LAST,
               description NULLS LAST, rating NULLS LAST, reviews NULLS LAST,
               release_date NULLS LAST, expiry_date NULLS LAST, pet_category_id NULLS LAST,
               supplier_id NULLS LAST) AS rn FROM product_rows)
  WHERE rn = 1
),
fact_rows AS (
  SELECT CAST(year(t.sale_date) * 10000 + month(t.sale_date) * 100 + day(t.sale_date) AS INTEGER)
           AS sale_date_key,
         c.customer_id, s.seller_id, p.product_id, st.store_id,
         t.sale_quantity AS quantity, CAST(t.product_price AS DECIMAL(12,2)) AS unit_price,
         CAST(t.sale_total_price AS DECIMAL(12,2)) AS total_price, t.source_row_id
  FROM typed t
  LEFT JOIN dim_customer c ON c.customer_src_id = t.sale_customer_id
  LEFT JOIN dim_seller s ON s.seller_src_id = t.sale_seller_id
  LEFT JOIN dim_product p ON p.product_src_id = t.sale_product_id
  LEFT JOIN dim_store st
    ON t.store_name IS NOT NULL
   AND st.store_key = md5(concat_ws('|', coalesce(t.store_name, ''),
         coalesce(t.store_location, ''), coalesce(t.store_city, ''),
         coalesce(t.store_state, ''), coalesce(t.store_country, '')))
),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY sale_date_key NULLS LAST, customer_id NULLS LAST,
              seller_id NULLS LAST, product_id NULLS LAST, store_id NULLS LAST,
              quantity NULLS LAST, unit_price NULLS LAST, total_price NULLS LAST,
              source_row_id NULLS LAST) AS BIGINT) AS sale_id,
         sale_date_key, customer_id, seller_id, product_id, store_id, quantity, unit_price,
         total_price, source_row_id
  FROM fact_rows
)
