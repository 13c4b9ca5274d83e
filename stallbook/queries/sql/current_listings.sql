SELECT *, count(*) OVER product AS snapshot_count,
    end_date = max(end_date) OVER (PARTITION BY marketplace) AS is_current
FROM sales_latest
WINDOW product AS (PARTITION BY marketplace, root_category_id, asin)
QUALIFY row_number() OVER (product ORDER BY end_date DESC, start_date DESC) = 1
