-- The row of `sales` that describes each product.
FROM sales
QUALIFY row_number() OVER (
    PARTITION BY marketplace, root_category_id, asin
    ORDER BY breadcrumb_path_category_ids DESC NULLS LAST, seller_id_mode DESC NULLS LAST,
        image_url DESC NULLS LAST, start_date DESC, end_date DESC, year DESC, week DESC) = 1
