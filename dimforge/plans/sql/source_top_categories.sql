SELECT product_category, CAST(sum(CAST(NULLIF(sale_total_price, '') AS DECIMAL(38,18))) AS DECIMAL(38,18)) AS revenue
FROM sale_rows
GROUP BY product_category
ORDER BY revenue DESC NULLS LAST, product_category ASC NULLS LAST
LIMIT 10
