-- uses: product_weeks
WITH featured AS (
    SELECT DISTINCT marketplace, root_category_id, asin, start_date, seller_id
    FROM product_weeks, unnest(string_split(seller_id_mode, '|')) AS tokens(seller_id)
    WHERE seller_id != ''
), steps AS (
    SELECT *, lag(start_date) OVER (
        PARTITION BY marketplace, root_category_id, asin ORDER BY start_date) AS previous_start_date
    FROM (SELECT DISTINCT * EXCLUDE (seller_id) FROM featured)
    QUALIFY previous_start_date IS NOT NULL
)
SELECT marketplace, root_category_id, asin, s.start_date, seller_id,
    if(bool_or(f.start_date = s.start_date), 'gained', 'lost') AS change_type, previous_start_date
FROM steps s JOIN featured f USING (marketplace, root_category_id, asin)
WHERE f.start_date IN (s.start_date, s.previous_start_date)
GROUP BY ALL HAVING count(*) = 1
