-- The rows of the three sales tables, with the 21 values outside the key as a list of text.
SELECT *, [
    is_available::TEXT, category_rank::TEXT, subcategory_rank::TEXT, brand, name, image_url,
    price::TEXT, review_count::TEXT, ratings::TEXT, breadcrumb_path_category_ids,
    ranking_category_ids, first_date_available::TEXT, revenue::TEXT, revenue_1p::TEXT,
    revenue_3p::TEXT, sales::TEXT, sales_1p::TEXT, sales_3p::TEXT, seller_ids, seller_id_mode,
    seller_types
] AS texts
FROM (
    SELECT DISTINCT 'staged' AS source, * FROM sales_staged
    UNION ALL BY NAME SELECT 'weekly' AS source, * FROM sales_weekly
    UNION ALL BY NAME SELECT 'latest' AS source, * FROM sales_latest
)
