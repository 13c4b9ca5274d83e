WITH products AS (
    SELECT *, count(*) OVER (PARTITION BY marketplace, launch_quarter) AS cohort_size
    FROM (
        SELECT marketplace, root_category_id, asin,
            date_trunc('quarter', min(first_date_available))::DATE AS launch_quarter
        FROM sales_weekly GROUP BY ALL
    )
)
SELECT marketplace, launch_quarter, start_date,
    count(DISTINCT (root_category_id, asin)) AS product_count, cohort_size,
    sum(revenue) AS revenue, sum(sales) AS sales
FROM sales_weekly NATURAL JOIN products GROUP BY ALL
