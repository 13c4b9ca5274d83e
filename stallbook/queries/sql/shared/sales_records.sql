-- The records of both sales feeds in their declared types.
-- uses: typed_records
SELECT * EXCLUDE (v), struct_pack(
    marketplace := v['marketplace'],
    root_category_id := v['root_category_id']::DECIMAL(38, 2)::BIGINT,
    year := v['year']::DECIMAL(38, 2)::INT,
    week := v['week'],
    start_date := v['start_date']::DATE,
    end_date := v['end_date']::DATE,
    asin := v['asin'],
    is_available := v['is_available']::DECIMAL(38, 2)::INT,
    category_rank := v['category_rank']::DECIMAL(38, 2)::BIGINT,
    subcategory_rank := v['subcategory_rank']::DECIMAL(38, 2)::BIGINT,
    brand := v['brand'],
    name := v['name'],
    image_url := v['image_url'],
    price := v['price']::DECIMAL(10, 2),
    review_count := v['review_count']::DECIMAL(38, 2)::BIGINT,
    ratings := v['ratings']::DECIMAL(3, 1),
    breadcrumb_path_category_ids := v['breadcrumb_path_category_ids'],
    ranking_category_ids := v['ranking_category_ids'],
    first_date_available := v['first_date_available']::TIMESTAMP,
    revenue := v['revenue']::DECIMAL(20, 2),
    revenue_1p := v['revenue_1p']::DECIMAL(20, 2),
    revenue_3p := v['revenue_3p']::DECIMAL(20, 2),
    sales := v['sales']::DECIMAL(20, 2),
    sales_1p := v['sales_1p']::DECIMAL(20, 2),
    sales_3p := v['sales_3p']::DECIMAL(20, 2),
    seller_ids := v['seller_ids'],
    seller_id_mode := v['seller_id_mode'],
    seller_types := v['seller_types']
) AS r
FROM typed_records WHERE table_name LIKE 'sales%'
