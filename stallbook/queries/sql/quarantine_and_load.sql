-- uses: checked_files, record_fates
SELECT path, table_name,
    CASE WHEN NOT passed THEN 'quarantined' WHEN loadable THEN 'loaded' ELSE 'skipped' END AS outcome,
    CASE WHEN passed AND loadable THEN count(r.added) END AS records,
    CASE WHEN passed AND loadable THEN count(*) FILTER (r.rejected) END AS rejected,
    CASE WHEN passed AND loadable THEN count(*) FILTER (NOT r.rejected AND NOT r.added) END
        AS duplicates,
    CASE WHEN passed AND loadable THEN count(*) FILTER (r.added) END AS added
FROM checked_files LEFT JOIN record_fates r USING (path)
WHERE pending
GROUP BY path, table_name, passed, loadable
