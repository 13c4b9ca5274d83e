-- The rows of `chosen`, once per listed seller and with their breadcrumb taken apart.
SELECT *, string_split(seller_id_mode, '|') AS listed, len(listed)::INT AS seller_num,
    unnest(coalesce(if(seller_num > 1 AND listed[-1] = '', listed[:-2], listed), [NULL])) AS seller,
    replace(breadcrumb_path_category_ids, '|', ' > ') AS category_path,
    string_split(breadcrumb_path_category_ids, '|') AS levels
FROM chosen
