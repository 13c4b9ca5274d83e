-- uses: build_weekly_fact
WITH sellers AS (
    SELECT marketplace, root_category_id, start_date, seller_id, sum(revenue) AS earned
    FROM build_weekly_fact WHERE seller_id != '' GROUP BY ALL HAVING earned > 0
), running AS (
    SELECT *, sum(earned) OVER market AS whole,
        sum(earned) OVER (market ORDER BY earned DESC, seller_id) AS so_far
    FROM sellers WINDOW market AS (PARTITION BY marketplace, root_category_id, start_date)
)
SELECT marketplace, root_category_id, start_date, count(*) AS seller_count, sum(earned) AS revenue,
    max(earned / whole) AS top_share, sum((earned / whole) ^ 2) AS hhi,
    count(*) FILTER (so_far + so_far < whole) + 1 AS sellers_for_half
FROM running GROUP BY ALL
