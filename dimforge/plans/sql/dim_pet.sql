-- with: typed
SELECT CAST(row_number() OVER (ORDER BY pet_type NULLS LAST, pet_name NULLS LAST,
            pet_breed NULLS LAST) AS BIGINT) AS pet_id,
       pet_type, pet_name, pet_breed
FROM (SELECT DISTINCT customer_pet_type AS pet_type, customer_pet_name AS pet_name,
             customer_pet_breed AS pet_breed
      FROM typed WHERE customer_pet_type IS NOT NULL)
