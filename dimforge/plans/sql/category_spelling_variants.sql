WITH c AS (
  SELECT product_category AS raw,
         lower(regexp_replace(product_category, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g')) AS normalized
  FROM sale_rows WHERE product_category IS NOT NULL AND product_category <> ''
)
SELECT normalized, CAST(count(DISTINCT raw) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM c GROUP BY normalized HAVING count(DISTINCT raw) >= 2
