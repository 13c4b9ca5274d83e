-- The dimension rows that the sales rows in `chosen` give.
WITH typed AS (
    SELECT *,
        [regexp_extract(t, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)', 1) FOR t IN levels] AS prefixes,
        [CASE WHEN p = '' OR abs(try_cast(p AS DOUBLE)) < 0.1 THEN 0 ELSE coalesce(
            try_cast(try_cast(p AS DECIMAL(38, 0)) AS BIGINT),
            if(p LIKE '-%', -9223372036854775808, 9223372036854775807)::BIGINT) END
         FOR p IN prefixes] AS ids
    FROM ({product_rows_of_chosen})
)
SELECT DISTINCT marketplace, root_category_id, asin, coalesce(left(seller, 100), '') AS seller_id,
    brand, name, image_url, levels[1] AS category_name, category_path,
    ids[1] AS category_id0, ids[2] AS category_id1, ids[3] AS category_id2, ids[4] AS category_id3,
    ids[5] AS category_id4, ids[6] AS category_id5, ids[7] AS category_id6,
    first_date_available, seller_num, seller_types, 0 AS data_type,
    created_datetime, modified_datetime
FROM typed
