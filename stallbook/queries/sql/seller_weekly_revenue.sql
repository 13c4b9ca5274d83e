-- uses: build_weekly_fact
SELECT marketplace, seller_id, start_date, count(DISTINCT asin) AS product_count,
    sum(revenue) AS revenue, sum(revenue_1p) AS revenue_1p, sum(revenue_3p) AS revenue_3p,
    sum(sales) AS sales, sum(sales_1p) AS sales_1p, sum(sales_3p) AS sales_3p
FROM build_weekly_fact GROUP BY ALL
