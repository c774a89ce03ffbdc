-- with: warehouse
WITH act AS (
  SELECT DISTINCT f.customer_id, d.year * 12 + d.month - 1 AS m
  FROM fact_sales f JOIN dim_date d ON d.date_key = f.sale_date_key
  WHERE f.customer_id IS NOT NULL
), coh AS (SELECT customer_id, min(m) AS c FROM act GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS cohort_size FROM coh GROUP BY c)
SELECT CAST(floor(coh.c / 12) AS INTEGER) AS cohort_year, CAST(coh.c % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(act.m - coh.c AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS active_customers,
       CAST(sizes.cohort_size AS BIGINT) AS cohort_size
FROM act JOIN coh USING (customer_id) JOIN sizes ON sizes.c = coh.c
GROUP BY coh.c, act.m, sizes.cohort_size
