-- uses: category_ancestors
SELECT a.marketplace, ancestor_id AS category_id,
    count(DISTINCT a.category_id) AS subtree_categories, count(asin) AS subtree_rows,
    coalesce(sum(revenue) FILTER (distance = 0), 0) AS own_revenue,
    coalesce(sum(revenue), 0) AS subtree_revenue
FROM category_ancestors a LEFT JOIN sales_weekly s
    ON s.marketplace = a.marketplace
    AND string_split(breadcrumb_path_category_ids, '|')[-1] = a.category_id::TEXT
GROUP BY 1, 2
