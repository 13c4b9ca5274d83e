SELECT marketplace, root_category_id, count(DISTINCT asin) AS product_count, count(*) AS row_count,
    sum(x * y) / sum(x * x) AS elasticity
FROM (
    SELECT *, ln(price) - avg(ln(price)) OVER product AS x, ln(sales) - avg(ln(sales)) OVER product AS y
    FROM sales_weekly WHERE sales > 0 AND price > 0 AND price < 99999999.99
    WINDOW product AS (PARTITION BY marketplace, root_category_id, asin)
    QUALIFY count(DISTINCT price) OVER product > 1
)
GROUP BY ALL
