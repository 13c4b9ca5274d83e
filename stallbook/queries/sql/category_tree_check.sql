FROM (
    SELECT c.marketplace, c.year, c.week, c.end_date, c.category_id, unnest([
        CASE WHEN c.preceding_category_id IS NOT NULL AND p.category_id IS NULL THEN 'orphan' END,
        CASE WHEN p.category_id = c.category_id THEN 'own_parent' END,
        CASE WHEN c.preceding_category_id IS NULL AND c.category_tree_level != 0
                  OR c.category_tree_level != p.category_tree_level::BIGINT + 1 THEN 'wrong_level' END,
        CASE WHEN c.preceding_category_id IS NULL AND c.path_by_id != c.category_id::TEXT
                  OR c.path_by_id != p.path_by_id || '|' || c.category_id THEN 'wrong_path' END,
        CASE WHEN c.subcategory_count != (
            SELECT count(*) FROM category_tree k
            WHERE k.marketplace = c.marketplace AND k.year = c.year AND k.week = c.week
                AND k.end_date = c.end_date AND k.preceding_category_id = c.category_id
        ) THEN 'wrong_count' END
    ]) AS problem
    FROM category_tree c LEFT JOIN category_tree p
        ON p.marketplace = c.marketplace AND p.year = c.year AND p.week = c.week
        AND p.end_date = c.end_date AND p.category_id = c.preceding_category_id
) WHERE problem IS NOT NULL
