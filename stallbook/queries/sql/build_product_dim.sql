WITH sales AS (FROM sales_weekly)
FROM ({product_dim_of_sales})
