-- uses: sales_records, checked_files
WITH waiting AS (
    FROM checked_files WHERE table_name = 'sales_latest' AND pending
), first_run AS (
    FROM waiting WHERE arrived_at < TIMESTAMP '2025-03-13'
    QUALIFY bool_and(passed) OVER () AND loadable
), second_run AS (
    FROM waiting ANTI JOIN first_run USING (file_name)
    QUALIFY bool_and(passed) OVER () AND loadable
), runs AS (
    SELECT path, TIMESTAMP '2025-03-13' AS run_at FROM first_run
    UNION ALL
    SELECT path, TIMESTAMP '2025-03-22' FROM second_run
)
SELECT * EXCLUDE (path, record_no)
FROM (
    SELECT *, '' AS path, 0 AS record_no FROM sales_latest
    UNION ALL
    SELECT r.* EXCLUDE (year, week), run_at, run_at, path, record_no
    FROM sales_records JOIN runs USING (path)
    WHERE binding = 'position' AND NOT rejected
)
QUALIFY row_number() OVER (
    PARTITION BY marketplace, root_category_id, start_date, end_date, asin
    ORDER BY path != '', created_datetime, path, record_no) = 1
