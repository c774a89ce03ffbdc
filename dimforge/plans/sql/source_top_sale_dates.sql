SELECT sale_date, CAST(count(*) AS BIGINT) AS sales_cnt
FROM sale_rows
GROUP BY sale_date
ORDER BY sales_cnt DESC, sale_date ASC NULLS LAST
LIMIT 20
