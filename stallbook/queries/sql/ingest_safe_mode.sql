-- uses: sales_records
FROM (
    SELECT r.*, TIMESTAMP '2025-03-22' AS created_datetime, created_datetime AS modified_datetime
    FROM sales_records
    WHERE table_name = 'sales_weekly' AND binding = 'name' AND loads_safely AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY path, record_no) = 1
) ANTI JOIN sales_weekly USING (marketplace, root_category_id, year, week, start_date, end_date, asin)
