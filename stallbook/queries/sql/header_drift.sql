-- uses: checked_files
SELECT table_name, array_to_string(f.path_keys, '/') AS path_keys,
    array_to_string(f.header, '|') AS header,
    CASE WHEN f.header = expected THEN 'exact' WHEN passed THEN 'reordered' ELSE 'invalid' END
        AS verdict,
    count(*) AS file_count, min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM checked_files f GROUP BY ALL
