-- uses: build_weekly_fact, keyed_staged
WITH sales AS (FROM keyed_staged WHERE from_last = 1)
SELECT * EXCLUDE (run) REPLACE (arg_min(created_datetime, run) OVER key AS created_datetime)
FROM (SELECT *, 1 AS run FROM build_weekly_fact UNION ALL SELECT *, 2 FROM ({weekly_fact_of_sales}))
WINDOW key AS (
    PARTITION BY marketplace, root_category_id, year, week, start_date, end_date, asin, seller_id)
QUALIFY run = max(run) OVER key
