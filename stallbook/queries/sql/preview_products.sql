-- uses: chosen_product_rows
WITH chosen AS (FROM chosen_product_rows)
SELECT marketplace, root_category_id, asin, seller AS seller_id, brand, name, image_url,
    category_path, levels[1] AS category,
    levels[1] AS category_id_0, levels[2] AS category_id_1, levels[3] AS category_id_2,
    levels[4] AS category_id_3, levels[5] AS category_id_4, levels[6] AS category_id_5,
    levels[7] AS category_id_6, seller_num, seller_types, created_datetime, modified_datetime
FROM ({product_rows_of_chosen})
