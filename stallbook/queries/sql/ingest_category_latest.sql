-- uses: category_records
SELECT * EXCLUDE (path, record_no)
FROM (
    SELECT *, '' AS path, 0 AS record_no FROM category_latest
    UNION ALL
    SELECT r.* EXCLUDE (year, week), TIMESTAMP '2025-03-22', TIMESTAMP '2025-03-22', path, record_no
    FROM category_records
    WHERE table_name = 'category_latest' AND binding = 'position' AND loads AND NOT rejected
)
QUALIFY row_number() OVER (
    PARTITION BY marketplace, end_date, start_date, category_id ORDER BY path, record_no) = 1
