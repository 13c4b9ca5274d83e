FROM (
    SELECT marketplace, root_category_id, year, week, start_date, end_date, asin, unnest([
        CASE WHEN revenue_1p + revenue_3p != revenue THEN 'revenue_split' END,
        CASE WHEN sales_1p + sales_3p != sales THEN 'sales_split' END,
        CASE WHEN revenue < 0 OR revenue_1p < 0 OR revenue_3p < 0
                  OR sales < 0 OR sales_1p < 0 OR sales_3p < 0 THEN 'negative_measure' END,
        CASE WHEN price <= 0 OR price = 99999999.99 THEN 'bad_price' END,
        CASE WHEN ratings < 0 OR ratings > 5 THEN 'bad_rating' END,
        CASE WHEN end_date != start_date + 6 THEN 'bad_period' END,
        CASE WHEN string_split(breadcrumb_path_category_ids, '|')[1] != root_category_id::TEXT
             THEN 'wrong_root' END
    ]) AS problem
    FROM sales_weekly
) WHERE problem IS NOT NULL
