-- uses: product_weeks
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY marketplace, root_category_id, asin ORDER BY start_date)
        - row_number() OVER (
            PARTITION BY marketplace, root_category_id, asin,
                brand, name, image_url, breadcrumb_path_category_ids, seller_id_mode
            ORDER BY start_date) AS island
    FROM product_weeks
), runs AS (
    SELECT marketplace, root_category_id, asin, island,
        brand, name, image_url, breadcrumb_path_category_ids, seller_id_mode,
        min(start_date) AS valid_from, count(*) AS week_count
    FROM islands GROUP BY ALL
)
SELECT marketplace, root_category_id, asin, row_number() OVER history::INT AS version_no,
    valid_from, lead(valid_from) OVER history AS valid_to, week_count,
    brand, name, image_url, breadcrumb_path_category_ids, seller_id_mode
FROM runs
WINDOW history AS (PARTITION BY marketplace, root_category_id, asin ORDER BY valid_from)
