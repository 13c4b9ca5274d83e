-- uses: validation_gate, checked_files, record_fates
SELECT g.*,
    count(DISTINCT path) FILTER (loads) AS loaded_files,
    count(DISTINCT path) FILTER (pending AND feed_passed AND NOT loadable) AS skipped_files,
    count(*) FILTER (loads AND added) AS rows_added
FROM validation_gate g
LEFT JOIN checked_files USING (table_name)
LEFT JOIN record_fates USING (path)
GROUP BY ALL
