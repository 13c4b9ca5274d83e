-- The ledger key of each feed file.
-- uses: feed_files
WITH last_first AS (
    SELECT path, table_name, file_name, list_reverse(path_keys) AS k, list_reverse(path_values) AS v,
        [regexp_extract(x, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) FOR x IN v] AS prefixes,
        [coalesce(try_cast(p AS DECIMAL(38, 0)),
                  sign(try_cast(p AS DOUBLE)) * 1e30::DECIMAL(31, 0), 0) FOR p IN prefixes] AS n
    FROM feed_files
)
SELECT path, table_name,
    coalesce(left(v[list_position(k, 'marketplace')], 50), '0') AS marketplace,
    least(greatest(coalesce(n[list_position(k, 'root_category_id')], -1),
        -9223372036854775808), 9223372036854775807)::BIGINT AS root_category_id,
    least(greatest(coalesce(n[list_position(k, 'year')], 0), -2147483648), 2147483647)::INT AS year,
    coalesce(left(v[list_position(k, 'week')], 10), '0') AS week,
    file_name
FROM last_first
