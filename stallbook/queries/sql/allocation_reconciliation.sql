-- uses: build_weekly_fact
WITH allocated AS (
    SELECT marketplace, root_category_id, year, week, start_date, end_date, asin,
        count(*) AS sellers, coalesce(sum(revenue), 0) AS amount
    FROM build_weekly_fact GROUP BY ALL
)
SELECT marketplace, root_category_id,
    CASE WHEN seller_id_mode IS NULL THEN 'null_list'
         WHEN sellers < len(string_split(seller_id_mode, '|')) THEN 'lost_token'
         WHEN amount != revenue THEN 'rounding' ELSE 'none' END AS cause,
    count(*) AS source_rows, sum(sellers)::BIGINT AS fact_rows, sum(revenue) AS source_revenue,
    sum(amount) AS allocated_revenue, sum(revenue) - sum(amount) AS gap
FROM sales_weekly NATURAL JOIN allocated
WHERE revenue IS NOT NULL GROUP BY ALL
