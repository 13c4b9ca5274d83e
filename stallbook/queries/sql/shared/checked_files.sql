-- Every feed file with its header, its verdict, and whether the next run loads it.
-- uses: feed_files, csv_records, ledger_partition_values
WITH judged AS (
    SELECT f.* EXCLUDE (content), coalesce(r.fields, []) AS header,
        list_sort(header) = list_sort(expected) AS passed,
        NOT EXISTS (
            FROM load_ledger l WHERE l.table_name = f.table_name AND l.file_name = f.file_name
        ) AS pending,
        f.path NOT IN (SELECT path FROM ledger_partition_values NATURAL JOIN load_ledger)
            AS pending_by_folder
    FROM feed_files f LEFT JOIN csv_records r ON r.path = f.path AND r.record_no = 0
)
SELECT *,
    bool_and(passed OR NOT pending) OVER feed AS feed_passed,
    pending AND loadable AND feed_passed AS loads,
    pending_by_folder AND sound_path AND bool_and(passed OR NOT pending_by_folder) OVER feed
        AS loads_safely
FROM judged
WINDOW feed AS (PARTITION BY table_name)
