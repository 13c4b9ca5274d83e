-- Each feed's folder, declared columns and key.
WITH layouts AS (
    SELECT
        ['start_date', 'end_date', 'asin', 'is_available', 'category_rank', 'subcategory_rank',
         'brand', 'name', 'image_url', 'price', 'review_count', 'ratings',
         'breadcrumb_path_category_ids', 'ranking_category_ids', 'first_date_available',
         'revenue', 'revenue_1p', 'revenue_3p', 'sales', 'sales_1p', 'sales_3p',
         'seller_ids', 'seller_id_mode', 'seller_types'] AS sales,
        ['end_date', 'start_date', 'category_id', 'active', 'category_name',
         'preceding_category_id', 'root_category_id', 'root_category_name', 'path_by_id',
         'path_by_name', 'path_by_id_array', 'path_by_name_array', 'category_tree_level',
         'subcategory_count', 'updated_at'] AS categories
)
SELECT 'sales_weekly' AS table_name,
    'version=2/format=csv/table=sales_estimates_weekly_v2/' AS folder,
    ['marketplace', 'root_category_id', 'year', 'week'] || sales AS declared,
    ['marketplace', 'root_category_id', 'year', 'week', 'start_date', 'end_date', 'asin'] AS key
FROM layouts
UNION ALL
SELECT 'sales_latest', 'version=2/format=csv/table=sales_estimates_weekly_v2_latest/',
    ['marketplace', 'root_category_id'] || sales,
    ['marketplace', 'root_category_id', 'start_date', 'end_date', 'asin']
FROM layouts
UNION ALL
SELECT 'category_tree', 'version=2/format=csv/table=category_tree_v2/',
    ['marketplace', 'year', 'week'] || categories,
    ['marketplace', 'year', 'week', 'end_date', 'category_id']
FROM layouts
UNION ALL
SELECT 'category_latest', 'version=2/format=csv/table=category_tree_v2_latest/',
    ['marketplace'] || categories,
    ['marketplace', 'end_date', 'start_date', 'category_id']
FROM layouts
