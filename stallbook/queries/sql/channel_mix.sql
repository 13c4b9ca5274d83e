SELECT ['root_week', 'root', 'week', 'marketplace'][grouping(root_category_id, start_date) + 1]
        AS grain,
    marketplace, root_category_id, start_date, count(*) AS row_count,
    sum(s.revenue) AS revenue, sum(s.revenue_1p) AS revenue_1p, sum(s.revenue_3p) AS revenue_3p,
    CASE WHEN sum(own + rest) > 0 THEN sum(own) / sum(own + rest) END AS share_1p
FROM (SELECT *, coalesce(revenue_1p, 0) AS own, coalesce(revenue_3p, 0) AS rest FROM sales_weekly) s
GROUP BY marketplace, CUBE (root_category_id, start_date)
