SELECT marketplace, root_category_id, asin, start_date, end_date,
    is_available, category_rank, price, seller_id_mode, created_datetime
FROM sales_staged
WHERE COLUMNS('^(marketplace|root_category_id|year|week|start_date|end_date|asin)$') IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY marketplace, root_category_id, asin
    ORDER BY end_date DESC, start_date DESC, created_datetime, source_path, line_no) = 1
