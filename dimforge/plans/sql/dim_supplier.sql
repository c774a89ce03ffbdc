-- with: typed
WITH keyed AS (
  SELECT md5(concat_ws('|', coalesce(supplier_name, ''), coalesce(supplier_email, ''),
             coalesce(supplier_phone, ''), coalesce(supplier_address, ''),
             coalesce(supplier_city, ''), coalesce(supplier_country, ''))) AS supplier_key,
         supplier_name AS name, supplier_contact AS contact, supplier_email AS email,
         supplier_phone AS phone, supplier_address AS address, supplier_city AS city,
         supplier_country AS country
  FROM typed WHERE supplier_name IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY supplier_key ORDER BY name NULLS LAST,
         contact NULLS LAST, email NULLS LAST, phone NULLS LAST, address NULLS LAST,
         city NULLS LAST, country NULLS LAST) AS rn
  FROM keyed
)
SELECT CAST(row_number() OVER (ORDER BY supplier_key) AS BIGINT) AS supplier_id,
       supplier_key, name, contact, email, phone, address, city, country
FROM ranked WHERE rn = 1
