-- uses: feed_files
SELECT path, table_name, file_name,
    array_to_string(path_keys, '/') AS path_keys, array_to_string(path_values, '/') AS path_values,
    loadable, strlen(content) AS size_bytes,
    row_number() OVER (PARTITION BY table_name ORDER BY path) AS load_order
FROM feed_files
