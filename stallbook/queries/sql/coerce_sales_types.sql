-- uses: sales_records
SELECT path, record_no, r.*
FROM sales_records WHERE table_name = 'sales_weekly' AND binding = 'position' AND loadable
