-- with: typed
WITH ranked AS (
  SELECT sale_seller_id AS seller_src_id, seller_first_name AS first_name,
         seller_last_name AS last_name, seller_email AS email, seller_country AS country,
         seller_postal_code AS postal_code,
         row_number() OVER (PARTITION BY sale_seller_id ORDER BY seller_first_name NULLS LAST,
           seller_last_name NULLS LAST, seller_email NULLS LAST, seller_country NULLS LAST,
           seller_postal_code NULLS LAST) AS rn
  FROM typed WHERE sale_seller_id IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY seller_src_id) AS BIGINT) AS seller_id,
       seller_src_id, first_name, last_name, email, country, postal_code
FROM ranked WHERE rn = 1
