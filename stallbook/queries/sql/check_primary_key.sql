SELECT marketplace, root_category_id, year, week, start_date, end_date, asin,
    sum(copies)::BIGINT AS row_count, count(*) AS version_count,
    marketplace || root_category_id || year || week || start_date || end_date || asin IS NULL
        AS has_null_key
FROM (
    SELECT * EXCLUDE (source_path, line_no, created_datetime, modified_datetime), count(*) AS copies
    FROM sales_staged GROUP BY ALL
)
GROUP BY ALL HAVING row_count > 1 OR has_null_key
