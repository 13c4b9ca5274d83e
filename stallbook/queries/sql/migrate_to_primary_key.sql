SELECT * EXCLUDE (source_path, line_no)
FROM (
    SELECT * REPLACE (
        coalesce(marketplace, '') AS marketplace, coalesce(root_category_id, 0) AS root_category_id,
        coalesce(year, 0) AS year, coalesce(week, '') AS week, coalesce(asin, '') AS asin)
    FROM sales_staged WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin
    ORDER BY created_datetime, source_path, line_no) = 1
