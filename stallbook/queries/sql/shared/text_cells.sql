-- One row per data record and declared column, bound once by position and once by name.
-- uses: checked_files, csv_records
WITH bound AS (
    SELECT table_name, path, key, column_name, binding,
        path_values[list_position(path_keys, column_name)] AS path_value,
        list_position(if(binding = 'name', header, expected), column_name) AS place
    FROM (SELECT *, unnest(declared) AS column_name FROM checked_files),
        (VALUES ('position'), ('name')) AS bindings(binding)
)
SELECT table_name, path, record_no, binding, column_name, list_contains(key, column_name) AS in_key,
    coalesce(path_value, nullif(nullif(fields[place], '\N'), 'NULL')) AS text
FROM bound JOIN csv_records USING (path)
WHERE record_no > 0
