-- uses: checked_files, ledger_partition_values
FROM load_ledger
UNION ALL
SELECT DISTINCT * EXCLUDE (path), TIMESTAMP '2025-03-22', TIMESTAMP '2025-03-22'
FROM ledger_partition_values SEMI JOIN (FROM checked_files WHERE loads) USING (path)
