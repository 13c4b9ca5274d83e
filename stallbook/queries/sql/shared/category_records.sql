-- The records of both category feeds in their declared types.
-- uses: typed_records
SELECT * EXCLUDE (v), struct_pack(
    marketplace := v['marketplace'],
    year := v['year']::DECIMAL(38, 2)::INT,
    week := v['week'],
    end_date := v['end_date']::DATE,
    start_date := v['start_date']::DATE,
    category_id := v['category_id']::DECIMAL(38, 2)::BIGINT,
    active := v['active']::BOOLEAN,
    category_name := v['category_name'],
    preceding_category_id := v['preceding_category_id']::DECIMAL(38, 2)::BIGINT,
    root_category_id := v['root_category_id']::DECIMAL(38, 2)::BIGINT,
    root_category_name := v['root_category_name'],
    path_by_id := v['path_by_id'],
    path_by_name := v['path_by_name'],
    path_by_id_array := v['path_by_id_array'],
    path_by_name_array := v['path_by_name_array'],
    category_tree_level := v['category_tree_level']::DECIMAL(38, 2)::INT,
    subcategory_count := v['subcategory_count']::DECIMAL(38, 2)::INT,
    updated_at := v['updated_at']::DATE
) AS r
FROM typed_records WHERE table_name LIKE 'category%'
