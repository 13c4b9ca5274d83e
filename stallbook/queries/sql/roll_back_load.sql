WITH sales AS (FROM sales_weekly WHERE created_datetime::DATE != DATE '2025-03-04'),
products AS (
    SELECT marketplace, root_category_id, asin,
        count(*) FILTER (created_datetime::DATE = DATE '2025-03-04') AS removed_rows,
        count(*) - removed_rows AS remaining_rows
    FROM sales_weekly GROUP BY marketplace, root_category_id, asin
), facts AS (
    SELECT marketplace, root_category_id, asin, count(*) AS fact_rows, sum(revenue) AS revenue
    FROM ({weekly_fact_of_sales}) GROUP BY ALL
), dimension AS (
    SELECT marketplace, root_category_id, asin, name, category_path, created_datetime,
        count(*) AS dimension_rows,
        string_agg(seller_id, '|' ORDER BY seller_id) AS dimension_sellers
    FROM ({product_dim_of_sales}) GROUP BY ALL
)
SELECT products.*, coalesce(fact_rows, 0) AS fact_rows,
    coalesce(dimension_rows, 0) AS dimension_rows,
    revenue, dimension_sellers, name, category_path, created_datetime
FROM products
LEFT JOIN facts USING (marketplace, root_category_id, asin)
LEFT JOIN dimension USING (marketplace, root_category_id, asin)
