-- The distinct staged rows with a whole key, numbered from the first and from the last of each key.
SELECT * EXCLUDE (source_path, line_no),
    row_number() OVER (key ORDER BY created_datetime, source_path, line_no) AS from_first,
    count(*) OVER key - from_first + 1 AS from_last
FROM (SELECT DISTINCT * FROM sales_staged)
WHERE COLUMNS('^(marketplace|root_category_id|year|week|start_date|end_date|asin)$') IS NOT NULL
WINDOW key AS (PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin)
