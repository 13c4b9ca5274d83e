SELECT marketplace, root_category_id, count(*) AS row_count,
    covar_pop(y, x) / var_pop(x) AS slope, avg(y) - slope * avg(x) AS intercept,
    CASE WHEN count(DISTINCT sales) > 1 THEN corr(y, x) ^ 2 END AS r_squared
FROM (
    SELECT *, ln(category_rank) AS x, ln(sales) AS y
    FROM sales_weekly WHERE category_rank > 0 AND sales > 0
)
GROUP BY marketplace, root_category_id HAVING count(DISTINCT category_rank) > 1
