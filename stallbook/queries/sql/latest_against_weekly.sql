-- uses: sales_values
WITH weekly AS (
    FROM sales_values WHERE source = 'weekly'
    QUALIFY row_number() OVER (
        PARTITION BY marketplace, root_category_id, start_date, end_date, asin
        ORDER BY year DESC, week DESC) = 1
)
SELECT marketplace, root_category_id, start_date, end_date,
    count(*) - count(w.source) AS only_latest, count(*) - count(l.source) AS only_weekly,
    count(*) FILTER (l.texts IS NOT DISTINCT FROM w.texts) AS equal_rows,
    count(l.source || w.source) - equal_rows AS differing_rows,
    (coalesce(sum(l.revenue), 0) - coalesce(sum(w.revenue), 0))::DECIMAL(38, 2) AS revenue_gap
FROM (FROM sales_values WHERE source = 'latest') l
FULL JOIN weekly w USING (marketplace, root_category_id, start_date, end_date, asin)
GROUP BY 1, 2, 3, 4 HAVING count(l.source) > 0
