-- uses: ledger_partition_values
WITH both_sides AS (
    FROM (SELECT * EXCLUDE (path), count(*) AS files FROM ledger_partition_values GROUP BY ALL)
    NATURAL FULL JOIN load_ledger
)
SELECT table_name, marketplace, root_category_id, year, week, file_name,
    CASE WHEN files IS NULL THEN 'cleared'
         WHEN created_datetime IS NOT NULL THEN 'loaded'
         WHEN count(created_datetime) OVER (PARTITION BY table_name, file_name) > 0 THEN 'shadowed'
         ELSE 'pending' END AS status,
    coalesce(files, 0) AS file_count, created_datetime AS loaded_at
FROM both_sides
