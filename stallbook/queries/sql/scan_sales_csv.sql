-- uses: text_cells, feed_files
FROM (
    SELECT path, record_no, column_name, text
    FROM text_cells SEMI JOIN (FROM feed_files WHERE loadable) USING (path)
    WHERE table_name = 'sales_weekly' AND binding = 'position'
) PIVOT (max(text) FOR column_name IN (
    'marketplace', 'root_category_id', 'year', 'week', 'start_date', 'end_date', 'asin',
    'is_available', 'category_rank', 'subcategory_rank', 'brand', 'name', 'image_url', 'price',
    'review_count', 'ratings', 'breadcrumb_path_category_ids', 'ranking_category_ids',
    'first_date_available', 'revenue', 'revenue_1p', 'revenue_3p', 'sales', 'sales_1p', 'sales_3p',
    'seller_ids', 'seller_id_mode', 'seller_types'
))
