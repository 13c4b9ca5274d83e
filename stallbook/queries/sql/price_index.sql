-- uses: product_weeks
WITH priced AS (
    SELECT marketplace, root_category_id, start_date, asin, price::DOUBLE AS price
    FROM product_weeks WHERE price > 0 AND price < 99999999.99
), dates AS (
    SELECT marketplace, root_category_id, start_date,
        lag(start_date) OVER (PARTITION BY marketplace, root_category_id ORDER BY start_date)
            AS previous_start_date
    FROM priced GROUP BY marketplace, root_category_id, start_date
), links AS (
    SELECT marketplace, root_category_id, start_date, previous_start_date,
        count(e.price) AS matched_products, exp(avg(ln(l.price / e.price))) AS price_ratio
    FROM dates JOIN priced l USING (marketplace, root_category_id, start_date)
    LEFT JOIN (SELECT * EXCLUDE (start_date), start_date AS previous_start_date FROM priced) e
        USING (marketplace, root_category_id, previous_start_date, asin)
    GROUP BY ALL
)
SELECT *, 100 * product(coalesce(price_ratio, 1))
    OVER (PARTITION BY marketplace, root_category_id ORDER BY start_date) AS price_index
FROM links
