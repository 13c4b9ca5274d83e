-- uses: checked_files
SELECT path, table_name, passed,
    array_to_string(list_sort([n FOR n IN expected IF NOT list_contains(header, n)]), '|')
        AS missing_names,
    array_to_string([n FOR n IN names IF NOT list_contains(expected, n)], '|') AS extra_names,
    array_to_string([n FOR n IN names IF len([m FOR m IN header IF m = n]) > 1], '|')
        AS repeated_names
FROM (SELECT *, list_sort(list_distinct(header)) AS names FROM checked_files WHERE pending)
