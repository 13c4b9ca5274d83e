WITH weeks AS (
    SELECT marketplace, end_date,
        coalesce(string_split(breadcrumb_path_category_ids, '|')[-1], '') AS leaf,
        count(*) AS row_count, sum(revenue) AS revenue
    FROM sales_weekly GROUP BY ALL
)
SELECT w.*, t.end_date AS snapshot_end_date, category_name, preceding_category_id
FROM weeks w LEFT JOIN category_tree t
    ON t.marketplace = w.marketplace AND category_id::TEXT = leaf AND t.end_date <= w.end_date
QUALIFY row_number() OVER (
    PARTITION BY w.marketplace, w.end_date, leaf ORDER BY t.end_date DESC, year DESC, week DESC) = 1
