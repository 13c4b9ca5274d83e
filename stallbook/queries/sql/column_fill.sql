-- uses: feeds
WITH cells AS (
    SELECT marketplace, start_date, column_name, to_json(s) -> column_name AS value
    FROM sales_weekly s, feeds, unnest(declared) AS d (column_name)
    WHERE table_name = 'sales_weekly' AND NOT list_contains(key, column_name)
)
SELECT marketplace, start_date, column_name, count(*) AS row_count,
    count(*) FILTER (json_type(value) = 'NULL') AS null_rows,
    count(*) FILTER (regexp_full_match(value::VARCHAR, '""|0|0\.0+')) AS blank_rows,
    (row_count - null_rows - blank_rows) / row_count AS fill_rate
FROM cells GROUP BY ALL
