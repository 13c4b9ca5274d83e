-- Each sales row once per distinct seller named in seller_ids.
SELECT DISTINCT marketplace, root_category_id, year, week, start_date, end_date, asin, seller_id
FROM (SELECT *, unnest(string_split(seller_ids, '|')) AS seller_id FROM sales_weekly)
WHERE seller_id != ''
