WITH d AS (
  SELECT sale_date AS raw,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(sale_date, '%m/%d/%Y') AS DATE) END AS date
  FROM sale_rows WHERE sale_date IS NOT NULL AND sale_date <> ''
)
SELECT date, CAST(count(DISTINCT raw) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM d WHERE date IS NOT NULL GROUP BY date HAVING count(DISTINCT raw) >= 2
