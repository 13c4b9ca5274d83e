-- The staged rows that enter sales_weekly.
-- uses: keyed_staged
SELECT * EXCLUDE (from_first, from_last)
FROM keyed_staged
ANTI JOIN sales_weekly USING (marketplace, root_category_id, year, week, start_date, end_date, asin)
WHERE from_first = 1
