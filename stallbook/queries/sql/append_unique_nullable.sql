FROM sales_staged
QUALIFY marketplace IS NULL OR root_category_id IS NULL OR year IS NULL OR week IS NULL
    OR end_date IS NULL OR asin IS NULL
    OR row_number() OVER (
        PARTITION BY marketplace, root_category_id, year, week, end_date, asin
        ORDER BY created_datetime, source_path, line_no) = 1
