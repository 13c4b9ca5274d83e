WITH delays AS (
    SELECT marketplace, start_date, created_datetime::DATE AS load_day,
        (load_day - end_date)::INT AS delay
    FROM sales_weekly
)
SELECT marketplace, start_date, count(*) AS row_count, count(*) FILTER (delay > 7) AS late_rows,
    count(DISTINCT load_day) AS load_days, min(delay) AS min_delay,
    list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
    list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays GROUP BY marketplace, start_date
