-- uses: build_weekly_fact
WITH months AS (
    SELECT *, (revenue::DECIMAL(30, 2) * 100)::HUGEINT AS cents, end_date - start_date + 1 AS all_days,
        unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM build_weekly_fact WHERE revenue IS NOT NULL AND end_date >= start_date
), prorated AS (
    SELECT *, last_day(month_start) - greatest(start_date, month_start) + 1 AS month_days,
        CASE WHEN last_day(month_start) < end_date
             THEN sign(cents) * ((2 * abs(cents) * month_days + all_days) // (2 * all_days)) END AS part
    FROM months
)
SELECT marketplace, seller_id, month_start,
    (sum(amount)::DECIMAL(34, 0) * 0.01)::DECIMAL(38, 2) AS revenue, count(*) AS fact_rows
FROM (
    SELECT *, coalesce(part, cents - sum(coalesce(part, 0)) OVER (
        PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin, seller_id
    )) AS amount
    FROM prorated
)
GROUP BY ALL
