-- uses: product_weeks
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY marketplace, root_category_id, start_date ORDER BY revenue DESC, asin
    )::INT AS place
    FROM product_weeks WHERE revenue IS NOT NULL
)
SELECT marketplace, root_category_id, start_date, place, asin, name, revenue, sales, previous_place
FROM placed NATURAL LEFT JOIN (
    SELECT marketplace, root_category_id, asin, start_date + 7 AS start_date, place AS previous_place
    FROM placed
)
WHERE place <= 10
