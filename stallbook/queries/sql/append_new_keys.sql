-- uses: accepted_sales
FROM sales_weekly UNION ALL FROM accepted_sales
