-- uses: sales_records
SELECT * EXCLUDE (path, record_no)
FROM (
    SELECT *, '' AS path, 0 AS record_no FROM sales_weekly
    UNION ALL
    SELECT r.*, TIMESTAMP '2025-03-22', TIMESTAMP '2025-03-22', path, record_no
    FROM sales_records
    WHERE table_name = 'sales_weekly' AND binding = 'position' AND loads AND NOT rejected
)
QUALIFY row_number() OVER (
    PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin
    ORDER BY path, record_no) = 1
