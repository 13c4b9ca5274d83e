-- uses: product_weeks
WITH RECURSIVE numbered AS (
    SELECT marketplace, root_category_id, asin, start_date, row_number() OVER (
        PARTITION BY marketplace, root_category_id, asin ORDER BY start_date) AS n
    FROM product_weeks QUALIFY is_available = 0
), chains AS (
    SELECT *, start_date AS began FROM numbered
    UNION ALL
    SELECT w.*, began FROM chains c JOIN numbered w USING (marketplace, root_category_id, asin)
    WHERE w.n = c.n + 1 AND w.start_date = c.start_date + 7
), spells AS (
    SELECT marketplace, root_category_id, asin, began AS first_start_date,
        max(start_date) AS last_start_date, count(*) AS week_count
    FROM (SELECT * EXCLUDE (began), min(began) AS began FROM chains GROUP BY ALL)
    GROUP BY ALL
)
SELECT s.*, max(sales) FILTER (start_date = first_start_date - 7) AS sales_before,
    count(*) FILTER (start_date = last_start_date + 7 AND is_available != 0) > 0 AS restocked
FROM spells s JOIN product_weeks USING (marketplace, root_category_id, asin)
GROUP BY ALL
