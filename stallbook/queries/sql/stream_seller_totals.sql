-- uses: keyed_staged
WITH sales AS (FROM keyed_staged WHERE from_first = 1)
SELECT marketplace, seller_id, start_date,
    count(*) AS fact_rows, sum(revenue) AS revenue, sum(sales) AS sales
FROM ({weekly_fact_of_sales}) GROUP BY ALL
