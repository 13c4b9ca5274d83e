-- uses: chosen_product_rows
SELECT *,
    CASE WHEN sum(revenue) OVER market > 0 THEN revenue / sum(revenue) OVER market END AS revenue_share
FROM (
    SELECT marketplace, root_category_id, s.start_date, coalesce(c.brand, '') AS brand,
        count(DISTINCT asin) AS product_count, sum(s.revenue) AS revenue, sum(s.sales) AS sales
    FROM sales_weekly s JOIN chosen_product_rows c USING (marketplace, root_category_id, asin)
    GROUP BY ALL
)
WINDOW market AS (PARTITION BY marketplace, root_category_id, start_date)
