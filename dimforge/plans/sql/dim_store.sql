-- with: typed
WITH keyed AS (
  SELECT md5(concat_ws('|', coalesce(store_name, ''), coalesce(store_location, ''),
             coalesce(store_city, ''), coalesce(store_state, ''),
             coalesce(store_country, ''))) AS store_key,
         store_name AS name, store_location AS location, store_city AS city,
         store_state AS state, store_country AS country, store_phone AS phone,
         store_email AS email
  FROM typed WHERE store_name IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY store_key ORDER BY name NULLS LAST,
         location NULLS LAST, city NULLS LAST, state NULLS LAST, country NULLS LAST,
         phone NULLS LAST, email NULLS LAST) AS rn
  FROM keyed
)
SELECT CAST(row_number() OVER (ORDER BY store_key) AS BIGINT) AS store_id,
       store_key, name, location, city, state, country, phone, email
FROM ranked WHERE rn = 1
