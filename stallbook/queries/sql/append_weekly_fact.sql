WITH sales AS (FROM sales_staged)
FROM ({listed_shares_of_sales})
