-- with: warehouse
WITH per AS (
  SELECT p.category, p.product_src_id, CAST(sum(f.total_price) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
  GROUP BY p.category, p.product_src_id
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST,
         product_src_id ASC) AS INTEGER) AS rank FROM per
)
SELECT category, product_src_id, revenue, rank FROM ranked WHERE rank <= 3
