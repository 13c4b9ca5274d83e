WITH named AS (
    SELECT marketplace, asin, string_split(seller_id_mode, '|') AS featured,
        [s FOR s IN list_distinct(string_split(concat(seller_id_mode, '|', seller_ids), '|'))
         IF s != ''] AS offering,
        unnest(offering) AS seller_id
    FROM sales_weekly
)
SELECT marketplace, seller_id, count(*) AS offered_rows,
    count(*) FILTER (list_contains(featured, seller_id)) AS featured_rows,
    count(*) FILTER (len(offering) = 1) AS sole_rows, count(DISTINCT asin) AS product_count,
    featured_rows / offered_rows AS featured_rate
FROM named GROUP BY marketplace, seller_id
