-- Chooses anew on every day on which a product gained a row.
WITH choices AS (
    SELECT s.*, run_day
    FROM (
        SELECT DISTINCT marketplace, root_category_id, asin, created_datetime::DATE AS run_day
        FROM sales_weekly
    ) JOIN sales_weekly s USING (marketplace, root_category_id, asin)
    WHERE created_datetime::DATE <= run_day
    QUALIFY row_number() OVER (
        PARTITION BY marketplace, root_category_id, asin, run_day
        ORDER BY breadcrumb_path_category_ids DESC NULLS LAST, seller_id_mode DESC NULLS LAST,
            image_url DESC NULLS LAST, start_date DESC, end_date DESC, year DESC, week DESC) = 1
), chosen AS (
    SELECT DISTINCT * EXCLUDE (run_day) FROM choices
)
SELECT * REPLACE (min(d.created_datetime) OVER seller AS created_datetime),
    d.created_datetime = max(d.created_datetime) OVER product AS is_current
FROM ({product_dim_of_chosen}) d
WINDOW product AS (PARTITION BY marketplace, root_category_id, asin),
    seller AS (PARTITION BY marketplace, root_category_id, asin, seller_id)
QUALIFY d.created_datetime = max(d.created_datetime) OVER seller
