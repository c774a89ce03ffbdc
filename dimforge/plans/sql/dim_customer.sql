-- with: typed
WITH pets AS (
  SELECT row_number() OVER (ORDER BY pet_type NULLS LAST, pet_name NULLS LAST,
         pet_breed NULLS LAST) AS pet_id, pet_type, pet_name, pet_breed
  FROM (SELECT DISTINCT customer_pet_type AS pet_type, customer_pet_name AS pet_name,
               customer_pet_breed AS pet_breed
        FROM typed WHERE customer_pet_type IS NOT NULL)
), rows AS (
  SELECT t.sale_customer_id AS customer_src_id, t.customer_first_name AS first_name,
         t.customer_last_name AS last_name, t.customer_age AS age,
         t.customer_email AS email, t.customer_country AS country,
         t.customer_postal_code AS postal_code, p.pet_id
  FROM typed t
  LEFT JOIN pets p
    ON t.customer_pet_type IS NOT DISTINCT FROM p.pet_type
   AND t.customer_pet_name IS NOT DISTINCT FROM p.pet_name
   AND t.customer_pet_breed IS NOT DISTINCT FROM p.pet_breed
  WHERE t.sale_customer_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_src_id ORDER BY first_name NULLS LAST,
         last_name NULLS LAST, age NULLS LAST, email NULLS LAST, country NULLS LAST,
         postal_code NULLS LAST, pet_id NULLS LAST) AS rn
  FROM rows
)
SELECT CAST(row_number() OVER (ORDER BY customer_src_id) AS BIGINT) AS customer_id,
       customer_src_id, first_name, last_name, age, email, country, postal_code,
       CAST(pet_id AS BIGINT) AS pet_id
FROM ranked WHERE rn = 1
