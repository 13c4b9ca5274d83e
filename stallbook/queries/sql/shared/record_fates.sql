-- What becomes of each record of the sound pending files, if no file blocks another.
-- uses: sales_records, category_records
WITH looked_up AS (
    SELECT x.* EXCLUDE (r), if(table_name = 'sales_weekly',
        EXISTS (FROM (SELECT unnest(x.r)) JOIN sales_weekly
                USING (marketplace, root_category_id, year, week, start_date, end_date, asin)),
        EXISTS (FROM (SELECT unnest(x.r)) JOIN sales_latest
                USING (marketplace, root_category_id, start_date, end_date, asin))) AS is_stored
    FROM sales_records x
    UNION ALL
    SELECT x.* EXCLUDE (r), if(table_name = 'category_tree',
        EXISTS (FROM (SELECT unnest(x.r)) JOIN category_tree
                USING (marketplace, year, week, end_date, category_id)),
        EXISTS (FROM (SELECT unnest(x.r)) JOIN category_latest
                USING (marketplace, end_date, start_date, category_id)))
    FROM category_records x
)
SELECT path, record_no, key, is_stored, rejected, NOT rejected AND NOT is_stored
    AND row_number() OVER (PARTITION BY table_name, key ORDER BY path, record_no) = 1 AS added
FROM looked_up
WHERE binding = 'position' AND pending AND passed AND loadable
