-- One sales row per product and start_date.
FROM sales_weekly
QUALIFY row_number() OVER (
    PARTITION BY marketplace, root_category_id, asin, start_date
    ORDER BY end_date DESC, year DESC, week DESC) = 1
