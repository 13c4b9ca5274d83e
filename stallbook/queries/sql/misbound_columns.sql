-- uses: checked_files
FROM (
    SELECT path, table_name, unnest(expected) AS column_name, unnest(header) AS filled_from
    FROM checked_files WHERE passed AND loadable
)
WHERE column_name != filled_from
