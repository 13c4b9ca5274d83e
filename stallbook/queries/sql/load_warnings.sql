-- uses: typed_cells, feed_files
SELECT path, column_name, warning, count(*) AS value_count, min(record_no) AS first_record_no
FROM typed_cells SEMI JOIN (FROM feed_files WHERE loadable) USING (path)
WHERE table_name = 'sales_weekly' AND binding = 'position' AND warning IS NOT NULL
GROUP BY ALL
