-- uses: ingest_all, ingest_sales_weekly, sales_records, record_loads
WITH latest AS (
    SELECT revenue FROM sales_latest
    UNION ALL
    SELECT revenue FROM (
        SELECT r.* FROM sales_records
        WHERE table_name = 'sales_latest' AND binding = 'position' AND loads AND NOT rejected
        QUALIFY row_number() OVER (PARTITION BY key ORDER BY path, record_no) = 1
    ) ANTI JOIN sales_latest USING (marketplace, root_category_id, start_date, end_date, asin)
), sales AS (
    FROM ingest_sales_weekly
), fact AS ({weekly_fact_of_sales}), dimension AS ({product_dim_of_sales})
SELECT table_name, if(passed, 'ok', 'blocked') AS status, rows_before,
    rows_before + rows_added AS rows_after, revenue_total
FROM ingest_all JOIN (
    SELECT 'sales_weekly' AS table_name, count(*) AS rows_before,
        (SELECT sum(revenue) FROM sales) AS revenue_total FROM sales_weekly
    UNION ALL SELECT 'sales_latest', count(*), (SELECT sum(revenue) FROM latest) FROM sales_latest
    UNION ALL SELECT 'category_tree', count(*), NULL FROM category_tree
    UNION ALL SELECT 'category_latest', count(*), NULL FROM category_latest
) USING (table_name)
UNION ALL
SELECT 'load_ledger', 'ok', (SELECT count(*) FROM load_ledger), count(*), NULL FROM record_loads
UNION ALL SELECT 'product_dim', 'ok', 0, count(*), NULL FROM dimension
UNION ALL SELECT 'weekly_fact', 'ok', 0, count(*), sum(revenue) FROM fact
