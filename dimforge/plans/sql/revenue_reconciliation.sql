-- with: warehouse
SELECT CAST((SELECT count(*) FROM typed) AS BIGINT) AS rows,
       CAST((SELECT count(sale_total_price) FROM typed) AS BIGINT) AS priced_rows,
       CAST((SELECT sum(sale_total_price) FROM typed) AS DECIMAL(38,18)) AS raw_total,
       CAST((SELECT sum(total_price) FROM fact_sales) AS DECIMAL(22,2)) AS fact_total,
       CAST(CAST((SELECT sum(total_price) FROM fact_sales) AS DECIMAL(38,18))
            - CAST((SELECT sum(sale_total_price) FROM typed) AS DECIMAL(38,18)) AS DECIMAL(38,18)) AS difference
