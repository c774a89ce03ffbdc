-- with: typed
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
       d AS date,
       CAST(year(d) AS SMALLINT) AS year,
       CAST(month(d) AS SMALLINT) AS month,
       CAST(day(d) AS SMALLINT) AS day,
       CAST(quarter(d) AS SMALLINT) AS quarter
FROM (SELECT DISTINCT sale_date AS d FROM typed WHERE sale_date IS NOT NULL)
