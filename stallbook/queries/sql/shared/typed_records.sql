-- Each data record as a map of typed cells, with its key as a list and its file's verdicts.
-- uses: typed_cells, checked_files
SELECT r.*, f.* EXCLUDE (path, key)
FROM (
    SELECT path, record_no, binding,
        map_from_entries(list((column_name, value))) AS v,
        list(value ORDER BY column_name) FILTER (in_key) AS key,
        bool_or(in_key AND value IS NULL) AS rejected
    FROM typed_cells GROUP BY ALL
) r JOIN checked_files f USING (path)
