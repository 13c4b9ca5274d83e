-- uses: product_weeks
WITH later AS (
    SELECT marketplace, root_category_id, start_date, asin, revenue, sales, price,
        sales IS NOT NULL AND price > 0 AND price < 99999999.99 AS measured
    FROM product_weeks WHERE revenue IS NOT NULL
), effects AS (
    SELECT marketplace, root_category_id, start_date,
        sum(e.revenue) AS previous_revenue, sum(l.revenue) AS revenue,
        coalesce(sum(l.revenue) FILTER (e.revenue IS NULL), 0) AS entry_effect,
        coalesce(-sum(e.revenue) FILTER (l.revenue IS NULL), 0) AS exit_effect,
        coalesce(sum((l.price - e.price) * l.sales) FILTER (l.measured AND e.measured), 0)
            AS price_effect,
        coalesce(sum((l.sales - e.sales) * e.price) FILTER (l.measured AND e.measured), 0)
            AS volume_effect
    FROM later l FULL JOIN (SELECT * REPLACE (start_date + 7 AS start_date) FROM later) e
        USING (marketplace, root_category_id, start_date, asin)
    GROUP BY ALL
)
SELECT *, revenue - previous_revenue - entry_effect - exit_effect - price_effect - volume_effect
    AS other_effect
FROM effects WHERE other_effect IS NOT NULL
