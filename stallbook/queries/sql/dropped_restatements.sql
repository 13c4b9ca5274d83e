-- uses: sales_values, feeds
SELECT s.source_path, s.line_no, marketplace, root_category_id, year, week, start_date, end_date, asin,
    array_to_string(
        [declared[7 + i] FOR i IN range(1, 22) IF s.texts[i] IS DISTINCT FROM w.texts[i]], '|')
        AS changed_columns,
    (s.revenue - w.revenue)::DECIMAL(38, 2) AS revenue_change,
    (s.sales - w.sales)::DECIMAL(38, 2) AS sales_change
FROM sales_values s
JOIN sales_values w USING (marketplace, root_category_id, year, week, start_date, end_date, asin)
JOIN feeds ON table_name = 'sales_weekly'
WHERE s.source = 'staged' AND w.source = 'weekly' AND changed_columns != ''
