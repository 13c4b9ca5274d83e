-- uses: checked_files, sales_records
SELECT path, count(f.rejected) AS records, count(*) FILTER (f.rejected) AS rejected,
    count(s.created_datetime) AS stored,
    count(*) FILTER (NOT f.rejected AND s.created_datetime IS NULL) AS missing
FROM (SELECT path FROM checked_files WHERE table_name = 'sales_weekly' AND NOT pending)
LEFT JOIN (SELECT path, rejected, r.* FROM sales_records WHERE binding = 'position') f USING (path)
LEFT JOIN sales_weekly s
    USING (marketplace, root_category_id, year, week, start_date, end_date, asin)
GROUP BY path
