WITH levels AS (
    SELECT marketplace, root_category_id, asin, count(*) AS row_count,
        list_sort(list(sales))[(count(*) + 1) // 2] AS median_sales
    FROM sales_weekly WHERE sales > 0 GROUP BY ALL
)
SELECT marketplace, root_category_id, year, week, start_date, end_date, asin,
    sales, median_sales, row_count, sales / median_sales AS spike_ratio
FROM sales_weekly NATURAL JOIN levels
WHERE row_count >= 8 AND sales > 5 * median_sales
