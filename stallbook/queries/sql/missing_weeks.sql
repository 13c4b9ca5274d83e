WITH present AS (
    SELECT DISTINCT marketplace, root_category_id, date_trunc('week', start_date)::DATE AS week_start
    FROM sales_weekly
), calendar AS (
    SELECT marketplace,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM present GROUP BY marketplace
), gaps AS (
    SELECT marketplace, root_category_id, calendar.week_start
    FROM present JOIN calendar USING (marketplace)
    EXCEPT FROM present
)
SELECT g.*, count(l.file_name) AS ledger_files
FROM gaps g LEFT JOIN load_ledger l
    ON l.table_name = 'sales_weekly' AND l.marketplace = g.marketplace
    AND l.root_category_id = g.root_category_id AND l.year = isoyear(week_start)
    AND l.week IN (week(week_start)::TEXT, lpad(week(week_start)::TEXT, 2, '0'))
GROUP BY ALL
