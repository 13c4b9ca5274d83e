-- uses: build_product_dim
WITH levels AS (
    SELECT DISTINCT marketplace, root_category_id, asin, unnest(range(7))::INT AS level_no,
        unnest([category_id0, category_id1, category_id2, category_id3, category_id4, category_id5,
                category_id6]) AS category_id
    FROM build_product_dim
)
SELECT marketplace, start_date, level_no, category_id,
    count(DISTINCT asin) AS product_count, sum(revenue) AS revenue, sum(sales) AS sales
FROM sales_weekly NATURAL JOIN levels
WHERE category_id IS NOT NULL GROUP BY ALL
