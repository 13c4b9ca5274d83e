-- uses: build_weekly_fact
SELECT marketplace, root_category_id,
    row_number() OVER (root ORDER BY revenue DESC, seller_id)::INT AS place,
    seller_id, revenue, product_count,
    CASE WHEN sum(revenue) OVER root > 0 THEN revenue / sum(revenue) OVER root END AS revenue_share
FROM (
    SELECT marketplace, root_category_id, seller_id,
        sum(revenue) AS revenue, count(DISTINCT asin) AS product_count
    FROM build_weekly_fact WHERE revenue IS NOT NULL AND seller_id != '' GROUP BY ALL
)
WINDOW root AS (PARTITION BY marketplace, root_category_id)
QUALIFY place <= 10
