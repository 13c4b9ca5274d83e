-- uses: stream_ingest
WITH sales AS (FROM stream_ingest)
FROM (
    SELECT marketplace, root_category_id, count(*) AS dimension_rows
    FROM ({product_dim_of_sales}) GROUP BY ALL
) NATURAL JOIN (
    SELECT marketplace, root_category_id, count(*) AS fact_rows, sum(revenue) AS revenue
    FROM ({weekly_fact_of_sales}) GROUP BY ALL
)
