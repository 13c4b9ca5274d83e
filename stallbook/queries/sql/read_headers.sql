-- uses: checked_files
SELECT path, table_name, array_to_string(header, '|') AS header,
    array_to_string(expected, '|') AS expected_columns
FROM checked_files
