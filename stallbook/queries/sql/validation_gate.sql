-- uses: feeds, checked_files
SELECT table_name, count(path) AS total_files,
    (SELECT count(*) FROM load_ledger l WHERE l.table_name = feeds.table_name) AS ledger_rows,
    count(*) FILTER (pending) AS pending_files,
    count(*) FILTER (pending AND NOT f.passed) AS failed_files,
    failed_files = 0 AS passed
FROM feeds LEFT JOIN checked_files f USING (table_name)
GROUP BY feeds.table_name
