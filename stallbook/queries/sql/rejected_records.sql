-- uses: sales_records, csv_records
SELECT path, record_no,
    if(r.start_date IS NULL, 'no valid start_date', 'no valid end_date') AS reason,
    least(len(fields), len(expected))::INT AS field_count
FROM sales_records JOIN csv_records USING (path, record_no)
WHERE table_name = 'sales_weekly' AND binding = 'position' AND loads AND rejected
