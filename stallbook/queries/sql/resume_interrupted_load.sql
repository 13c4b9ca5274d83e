-- uses: sales_records, checked_files
WITH runs AS (
    SELECT path, if(ntile(2) OVER (ORDER BY path) = 1,
        TIMESTAMP '2025-03-22', TIMESTAMP '2025-03-25') AS run_at
    FROM checked_files WHERE table_name = 'sales_weekly' AND loads
)
FROM (
    SELECT r.*, run_at AS created_datetime, run_at AS modified_datetime
    FROM sales_records JOIN runs USING (path)
    WHERE binding = 'position' AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY path, record_no) = 1
) ANTI JOIN sales_weekly USING (marketplace, root_category_id, year, week, start_date, end_date, asin)
